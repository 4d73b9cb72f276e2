"""Encode documents to SentencePiece token ids and decode them, using an existing unigram or BPE model.

Encoding and decoding need no shuffle. The `sentencepiece` package loads the model and applies its normalisation rules;
segmentation uses the streaming search in `viterbi` and produces the same ids as that package's own encoder.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike
from fitloom.llm.runs import (
    mark_run_starts,
    from_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from fitloom.llm.texts import (
    chunk_slices,
    flat_bytes,
    prepare_for_python_tasks,
    sliding_values,
    to_binaries,
)
from fitloom.llm.viterbi import StreamingViterbi, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_CACHE_BYTES = 24 << 20

# SentencePiece model format constants: the whitespace marker, the text for unknown ids, and protobuf field numbers.
BLANK, UNKNOWN_TEXT = "▁", " ⁇ "
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX = 3, 3, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

_CHUNK_BYTES = 2 << 20


class PieceModel:
    """A SentencePiece model loaded from `path`, which defaults to DEFAULT_MODEL in the $TOKENIZER_DIR directory.

    The file is read once on the driver and serialised with the tasks. Models with user-defined or unused pieces are
    rejected.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            self.proto = file.read()
        fields = list(_protobuf_fields(self.proto))
        trainer, normalizer = (
            dict(
                _protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = {
            dict(_protobuf_fields(value)).get(_PIECE_TYPE)
            for number, value in fields
            if number == _PIECES
        }
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE) or piece_types & {
            _USER_DEFINED,
            _UNUSED,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )
        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.adds_blank = bool(normalizer.get(_DUMMY_PREFIX, True))

    def encode(self, text: ColumnLike) -> Column:
        """Encode each full text to a struct of `ids` and `round_trip`, which is true if they decode to the exact input.

        Encoding can be lossy: a model may normalise text, and it treats a literal ▁ as a space. Empty text has no
        ids, and both fields are null for null text. Invalid UTF-8 is converted to replacement characters.
        """
        # Python workers reuse broadcast values across tasks, which preserves the codec and its word cache.
        worker_cache = SparkSession.active().sparkContext.broadcast({})

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[rows]
                for batch in batches
                for rows in chunk_slices(batch, _CHUNK_BYTES)
            ):
                codec = worker_cache.value.get(
                    "codec"
                ) or worker_cache.value.setdefault("codec", Codec(self))
                ids = codec.encode(texts)
                round_trip = pc.equal(codec.decode(ids), texts.cast(pa.string()))
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )
                pa.default_memory_pool().release_unused()

        encode_udf = F.arrow_udf(encode_batches, "ids array<int>, round_trip boolean")
        return encode_udf(F.make_valid_utf8(text))

    def decode(self, ids: ColumnLike) -> Column:
        """Decode each array of token ids to text, preserving nulls.

        Control ids are skipped. Unknown, null and out-of-range ids decode to " ⁇ ", and invalid UTF-8 bytes decode
        to replacement characters.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Codec(self).decode, batches)

        return F.arrow_udf(decode_batches, "string")(ids)


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return (doc_id, ids, n_tokens, round_trip) for every (doc_id, text) row, including duplicates.

    Texts are never truncated, and null text produces null results. Other columns are ignored, and empty input produces
    empty output.
    """
    encoded = prepare_for_python_tasks(documents.select("doc_id", "text")).select(
        "doc_id", model.encode("text").alias("encoded")
    )
    n_tokens = F.array_size("encoded.ids").cast("bigint")
    return encoded.select(
        "doc_id", "encoded.ids", n_tokens.alias("n_tokens"), "encoded.round_trip"
    )


class Codec:
    """A process-local encoder and decoder that holds a model's lookup tables and a bounded cache of encoded words."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model.proto
        )
        all_ids = list(range(processor.get_piece_size()))
        unknown_id = processor.unk_id()
        is_byte = processor.is_byte(all_ids)
        is_control = processor.is_control(all_ids)
        piece_to_id = {}
        byte_ids = {}
        surfaces = [b""] * len(all_ids)
        for piece_id, piece in enumerate(processor.id_to_piece(all_ids)):
            if piece_id == unknown_id:
                surfaces[piece_id] = UNKNOWN_TEXT.encode()
            elif is_byte[piece_id]:
                byte = int(piece.strip("<>"), 16)
                byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
            elif not is_control[piece_id]:
                piece_to_id[piece], surfaces[piece_id] = (
                    piece_id,
                    piece.replace(BLANK, " ").encode(),
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.vocabulary = Vocabulary(
            piece_to_id,
            processor.get_score(all_ids),
            model.is_bpe,
            unknown_id,
            byte_ids,
        )
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

        # Adjacent bytes cannot be split if the pair occurs in a piece or the second is a UTF-8 continuation byte.
        data, offsets = flat_bytes(pa.array(list(piece_to_id)))
        self._is_joined = np.arange(1 << 16) & 0xC0 == 0x80
        self._is_joined[
            np.delete(sliding_values(data, ">u2")[:-1], offsets[1:] - 1)
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode an array of texts to token ids. Without byte fallback, consecutive unknown characters get one id.

        Texts are split into words between bytes that no piece can span, since every segmentation has a boundary there.
        Each distinct word is segmented only once.
        """
        data, offsets = flat_bytes(
            pa.array(map(self._processor.normalize, texts.fill_null("").to_pylist()))
        )
        is_word_end = ~self._is_joined[sliding_values(data, ">u2")[:-1]]
        is_word_end[offsets[offsets > 0] - 1] = True
        word_ends = np.flatnonzero(is_word_end) + 1
        words = to_binaries(data, np.diff(word_ends, prepend=0)).dictionary_encode()
        packed, id_offsets = flat_bytes(
            self._search(words.dictionary).take(words.indices)
        )
        ids = packed.view(np.int32)
        id_offsets = id_offsets[np.searchsorted(word_ends, offsets, "right")] // 4
        if not self.vocabulary.byte_ids:
            keep_mask = (ids != self.vocabulary.unknown_id) | mark_run_starts(
                ids, lengths_to_run_ids(np.diff(id_offsets))
            )
            ids = ids[keep_mask]
            id_offsets = lengths_to_offsets(keep_mask)[id_offsets]
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _search(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct words.

        Cache misses are encoded in sorted order, so consecutive searches mostly share a prefix. When the cache exceeds
        its size limit, all entries except the current words are evicted.
        """
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        def encode_word(word: bytes) -> bytes:
            stream = StreamingViterbi(self.vocabulary)
            return array("i", stream.feed(word.decode()) + stream.finish()).tobytes()

        new_entries = pa.table(
            [
                words.take(misses),
                list(map(encode_word, words.take(misses).to_pylist())),
            ],
            schema=self._known.schema,
        )
        cache = pa.concat_tables([self._known, new_entries]).combine_chunks()
        self._known = (
            cache if cache.nbytes <= WORD_CACHE_BYTES else cache.take(cache_indices)
        )
        return cache["ids"].take(cache_indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode an array of token id lists to texts."""
        ids, lengths = from_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        data, offsets = flat_bytes(
            self._surfaces.take(
                np.where(in_vocab, ids, self.vocabulary.unknown_id).astype(int)
            )
        )
        parts = np.split(data, offsets[lengths_to_offsets(lengths)[1:-1]])
        texts = [
            part.tobytes()
            .decode(errors="replace")
            .removeprefix(" " * self._model.adds_blank)
            for part in parts
        ]
        return pa.array(
            texts[: len(id_lists)],
            pa.string(),
            mask=id_lists.is_null().to_numpy(zero_copy_only=False),
        )


def _protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message: an int for varints, otherwise raw bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
