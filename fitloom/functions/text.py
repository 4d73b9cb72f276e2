"""Unicode-aware text cleaning, sentence splitting, tokenization and n-gram extraction."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column, index_range, let

WORD_CHARACTERS = r"\p{L}\p{N}_"
SPACE = r"\p{IsWhite_Space}"
WORD = rf"[{WORD_CHARACTERS}]+"
SYMBOL = rf"[^{WORD_CHARACTERS}{SPACE}]"
LINE_END = r"\r?\n"


def normalize_whitespace(text: ColumnLike) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def remove_digits(text: ColumnLike) -> Column:
    """Remove ASCII digits, preserving the surrounding whitespace."""
    return F.regexp_replace(text, "[0-9]+", "")


def lines(text: ColumnLike) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(text, LINE_END)


def sentences(text: ColumnLike) -> Column:
    """Split text into trimmed, non-empty sentences on whitespace that follows '.', '!' or '?'."""
    trimmed = F.regexp_replace(text, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}++\z", "")
    return F.array_remove(F.split(trimmed, rf"(?<=[.!?]){SPACE}+"), "")


def _find_all(text: ColumnLike, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokens(text: ColumnLike) -> Column:
    """Tokenize text into words and individual punctuation or symbol characters, preserving case."""
    return _find_all(text, f"{WORD}|{SYMBOL}")


def treebank_tokens(
    text: ColumnLike, clitics: str = "n['’]t|['’](?:s|m|d|re|ve|ll)"
) -> Column:
    """Tokenize like `tokens`, but split English contractions Treebank-style: "is" + "n't", "it" + "'s"."""
    clitic = rf"(?i:{clitics})(?![{WORD_CHARACTERS}])"
    return _find_all(
        text, rf"(?<=[{WORD_CHARACTERS}]){clitic}|{WORD}?(?={clitic})|{WORD}|{SYMBOL}"
    )


def wordpunct_tokens(text: ColumnLike) -> Column:
    """Tokenize text into words and runs of punctuation or symbol characters, preserving case."""
    return _find_all(text, f"{WORD}|{SYMBOL}+")


def words(text: ColumnLike) -> Column:
    """Extract lowercased words, defined as runs of letters, numbers and underscores."""
    return _find_all(F.lower(text), WORD)


def terms(text: ColumnLike) -> Column:
    """Extract `words` of at least two characters, used to compute term counts and weights."""
    return _find_all(F.lower(text), f"[{WORD_CHARACTERS}]{{2,}}")


def remove_punctuation(token_array: ColumnLike) -> Column:
    """Drop tokens that consist of a single ASCII punctuation character."""
    return F.filter(token_array, lambda token: ~token.isin(*string.punctuation))


def ngrams(token_array: ColumnLike, n: int) -> Column:
    """Return the n-grams of a token array as space-separated strings."""
    if n == 1:
        return column(token_array)

    def build_ngrams(array: Column) -> Column:
        return F.transform(
            index_range(F.array_size(array) - n + 1),
            lambda i: F.array_join(F.slice(array, i + 1, n), " "),
        )

    return let(token_array, build_ngrams)


def bag(token_array: ColumnLike) -> Column:
    """Build a document's bag of words as sorted (term, term_count) structs, without a shuffle."""

    def count_runs(sorted_tokens: Column) -> Column:
        def encode_runs(starts: Column) -> Column:
            def encode_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(sorted_tokens))
                return F.struct(
                    sorted_tokens[start].alias("term"),
                    (end - start).cast("bigint").alias("term_count"),
                )

            return F.transform(starts, encode_run)

        return let(
            F.filter(
                index_range(F.array_size(sorted_tokens)),
                lambda i: ~sorted_tokens[i].eqNullSafe(F.get(sorted_tokens, i - 1)),
            ),
            encode_runs,
        )

    return let(F.sort_array(token_array), count_runs)


def find_keywords(text: ColumnLike, keywords: Sequence[str]) -> Column:
    """Return the keywords found in the text, using case-insensitive substring matching."""
    lower_text = F.lower(text)
    return F.array_compact(
        F.array(
            *[
                F.when(lower_text.contains(keyword.lower()), keyword)
                for keyword in keywords
            ]
        )
    )
