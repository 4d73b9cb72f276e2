"""Vectorised feature hashing of word n-grams, without building the n-gram strings.

CRC-32 is linear: the checksum of a + b is the checksum of b XORed with the checksum of a shifted by len(b) zero bytes.
Only distinct words need to be hashed, and the checksums of successively longer n-grams are derived by table lookups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fitloom.llm.runs import lengths_to_run_ids
from fitloom.llm.texts import Strings, flat_bytes, to_binaries

# Translation table: keep digits, lowercase letters and non-ASCII bytes, lowercase A-Z, and map everything else to 0.
_WORD_BYTES = bytes(
    bytes([code]).lower()[0] * (code > 127 or chr(code).isalnum())
    for code in range(256)
)


@dataclass(frozen=True)
class NgramBuckets:
    """Hashes each space-joined n-gram of 1 to `longest` words to a bucket, using CRC-32 modulo `count`.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    count: int = 10_000
    longest: int = 3

    def of(self, texts: Strings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and bucket of every occurrence, first for unigrams, then bigrams and so on."""
        rows, word_ids, vocabulary = _words(texts)
        word_crcs, prefixed_crcs = (
            np.array([zlib.crc32(word, initial_crc) for word in vocabulary], np.uint32)[
                word_ids
            ]
            for initial_crc in (0, zlib.crc32(b" "))
        )
        lengths, length_ids = np.unique(
            np.array([1 + len(word) for word in vocabulary], int), return_inverse=True
        )
        tables = _build_crc_shift_tables(lengths)
        table_offsets = 256 * length_ids[word_ids]

        checksums = word_crcs
        yield rows, checksums % self.count
        for prefix_len in range(1, min(self.longest, len(rows))):
            crc_bytes = checksums[:-1].astype("<u4").view(np.uint8).reshape(-1, 4)
            checksums = prefixed_crcs[prefix_len:].copy()
            for table, byte_values in zip(tables, crc_bytes.T, strict=True):
                checksums ^= table.take(table_offsets[prefix_len:] + byte_values)
            in_same_text = rows[prefix_len:] == rows[:-prefix_len]
            yield rows[prefix_len:][in_same_text], checksums[in_same_text] % self.count


def _words(texts: Strings) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Tokenise the texts and return each word's text index and vocabulary index, along with the vocabulary."""
    data, offsets = flat_bytes(texts)
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8), offsets, 0
    )
    in_word = normalized != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    encoded = to_binaries(
        normalized[in_word], boundaries[1::2] - boundaries[::2]
    ).dictionary_encode()
    word_counts = np.diff(
        np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))
    )
    return (
        lengths_to_run_ids(word_counts),
        encoded.indices.to_numpy(),
        encoded.dictionary.to_pylist(),
    )


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build lookup tables of each checksum byte's contribution to the CRC after a shift by `lengths` zero bytes.

    The result is indexed by (byte position, length index, byte value).
    """
    shifted_bits = [
        [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
        for zeros in map(bytes, lengths.tolist())
    ]
    is_set = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32)
    ) & 1
    by_byte = np.array(shifted_bits, np.uint32).reshape(-1, 4, 1, 8).swapaxes(0, 1)
    return np.ascontiguousarray(np.bitwise_xor.reduce(by_byte * is_set, axis=3))
