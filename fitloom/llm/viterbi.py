"""Streaming SentencePiece tokenisation, using a Viterbi search that does not need the full text in memory.

Each character boundary stores a backpointer for the best path ending there. Any future piece must start within the last
`longest` boundaries, so only their paths survive. Once all survivor paths converge at one boundary, the segmentation
before it is final: its token ids are committed and its state is discarded.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

UNKNOWN_PENALTY = 10.0
"""Penalty that SentencePiece subtracts from the lowest piece score to score an out-of-vocabulary character."""

MAX_REMEMBERED = 1 << 20


class _MemoDict(dict):
    """A dictionary that computes and caches each value on first access."""

    def __init__(self, compute: Callable[[str], Any]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> Any:
        value = self[key] = self._compute(key)
        return value


class _MatchState(NamedTuple):
    """Matcher state: the longest suffix of the consumed text that is a prefix of some piece.

    `endings` lists the pieces ending here, longest first, as (piece, negated length, allowed predecessors). It always
    includes the last character, even if that is out of vocabulary. `after` maps a character to the next state.
    """

    length: int
    endings: tuple[tuple[str, int, _MemoDict], ...]
    after: _MemoDict


class Vocabulary:
    """A SentencePiece vocabulary and its rules for choosing a segmentation.

    A unigram model selects the path with the highest total score. In a BPE model, scores rank merges instead. The BPE
    encoding is the unique path on which re-merging the characters of any two adjacent pieces reproduces those pieces.
    The search allows only such transitions, so it produces the same ids as running BPE on the full text.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: Sequence[float],
        is_bpe: bool,
        unknown_id: int,
        byte_ids: dict[int, int],
    ) -> None:
        self.ids = ids
        self.is_bpe = is_bpe
        self.unknown_id = unknown_id
        self.byte_ids = byte_ids
        self.scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, ids))
        self._beginnings = {
            piece[:length] for piece in ids for length in range(1, len(piece) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        """Reset the match state and piece pair caches, which fill lazily and are cleared when they grow too large."""
        self._remembered, self._windows = 0, _MemoDict(self._window)
        self._predecessors = _MemoDict(
            lambda right: _MemoDict(functools.partial(self._may_follow, right=right))
        )
        self.start = self._windows[""]

    def _remember(self) -> None:
        self._remembered += 1
        if self._remembered > MAX_REMEMBERED:
            self._forget()

    def _window(self, context: str) -> _MatchState:
        suffixes = [context[start:] for start in range(len(context))]
        endings = tuple(
            (s, -len(s), self._predecessors[s])
            for s in suffixes
            if len(s) == 1 or s in self.ids
        )

        def transition(character: str) -> _MatchState:
            self._remember()
            candidates = (suffix + character for suffix in suffixes)
            return self._windows[
                next(filter(self._beginnings.__contains__, candidates), character)
            ]

        return _MatchState(len(context), endings, _MemoDict(transition))

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE on `left + right` (highest score first, leftmost on ties) reproduces both pieces."""
        self._remember()
        symbols = list(left + right)
        get_score = self.scores.get
        merge_scores = [
            get_score(first + second, -math.inf)
            for first, second in itertools.pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index > 0:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -math.inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -math.inf
                )
        return symbols == ([left, right] if left else [right])

    def spell(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback if available, otherwise as the unknown id."""
        return (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


class StreamingViterbi:
    """Incremental Viterbi search over one normalised text, which may arrive in arbitrary chunks.

    Index i of each state list refers to the i-th boundary after the last commit. `_last[i]` is the final piece of the
    best path to that boundary, and its length serves as the backpointer.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._last = [""]
        self._totals = [0.0]
        self._window = vocabulary.start

    @property
    def pending(self) -> int:
        """The number of characters consumed but not yet committed."""
        return len(self._last) - 1

    def feed(self, text: str) -> list[int]:
        """Consume text and return the newly committed ids. Convergence is checked every `longest` characters."""
        ids = []
        max_piece_length = self._vocabulary.longest
        extend = (
            self._extend_by_merges
            if self._vocabulary.is_bpe
            else self._extend_by_scores
        )
        for start in range(0, len(text), max_piece_length):
            extend(text[start : start + max_piece_length])
            if len(self._last) > max_piece_length:
                ids += self._commit(self._meeting_point())
        return ids

    def finish(self) -> list[int]:
        """Commit and return the remaining ids at the end of the text."""
        return self._commit(len(self._last) - 1)

    def _extend_by_merges(self, text: str) -> None:
        last_pieces, state = self._last, self._window
        for character in text:
            state = state.after[character]
            for piece, offset, may_follow in state.endings:
                if offset == -1 or may_follow[last_pieces[offset]]:
                    last_pieces.append(piece)
                    break
        self._window = state

    def _extend_by_scores(self, text: str) -> None:
        totals = self._totals
        scores = self._vocabulary.scores
        unk_score = self._vocabulary.unknown_score
        for character in text:
            self._window = self._window.after[character]
            path_scores = [
                totals[offset] + scores.get(piece, unk_score)
                for piece, offset, _ in self._window.endings
            ]
            totals.append(max(path_scores))
            self._last.append(self._window.endings[path_scores.index(totals[-1])][0])

    def _meeting_point(self) -> int:
        """Return the latest boundary shared by all survivor paths, i.e. those a partial match could still extend."""
        heads = set(range(self.pending - self._window.length, self.pending + 1))
        while len(heads) > 1:
            heads.remove(latest := max(heads))
            heads.add(latest - len(self._last[latest]))
        return heads.pop()

    def _commit(self, boundary: int) -> list[int]:
        reversed_ids = []
        position = boundary
        last_pieces = self._last
        piece_ids = self._vocabulary.ids
        while position > 0:
            piece = last_pieces[position]
            position -= len(piece)
            if piece in piece_ids:
                reversed_ids.append(piece_ids[piece])
            else:
                reversed_ids += reversed(self._vocabulary.spell(piece))
        del last_pieces[:boundary], self._totals[:boundary]
        return reversed_ids[::-1]
