"""Latent semantic analysis (LSA) of short passages, using a distributed randomised SVD of their TF-IDF matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.runs import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
    to_lists,
)
from fitloom.llm.texts import (
    Strings,
    iter_chunks,
    lowercase_code_points,
    hash_strings,
    to_binaries,
)
from fitloom.operators.linalg.blocks import (
    Block,
    batch_writer,
    pack,
    reduce_rows,
    to_numpy,
    unpack,
)
from fitloom.operators.linalg.sparse import sparse_matmul, sparse_transpose_matmul
from fitloom.runtime import MaterializedStep, materialize, repartition_small_scan

STRIDE = 16
"""Number of words between passage starts. Each passage spans two strides. Short texts need a smaller stride."""

OVERSAMPLING = 8
SLOTS, COLUMNS = 1 << 20, 1 << 16

_CHUNKS_SCHEMA = "payload binary, terms array<bigint>, counts array<bigint>"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded lowercase alphanumeric tokens: `numbers` indexes the distinct tokens in `spellings`."""

    numbers: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: Strings) -> TokenizedTexts:
        """Tokenize a chunk of texts."""
        code_points, offsets = lowercase_code_points(texts, np.strings.isalnum)
        in_token = code_points != 0
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        encoded = to_binaries(
            code_points[in_token], boundaries[1::2] - boundaries[::2]
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries[::2], offsets),
            encoded.dictionary,
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.numbers[self.offsets[row] : self.offsets[row + 1]]

    def slots(self) -> np.ndarray:
        """Return the hash slot of each distinct token."""
        return (hash_strings(self.spellings) % np.uint64(SLOTS)).astype(np.int32)


class Vocabulary:
    """A hashed vocabulary. Occupied hash slots map to at most COLUMNS *terms*, bounding the size of the latent space.

    Every input word gets a term, regardless of corpus size. Hash collisions only slightly inflate search similarity.
    """

    def __init__(self, texts_df: DataFrame) -> None:
        def extract_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"slot": TokenizedTexts.of(chunk["text"]).slots()})
                for chunk in iter_chunks(batches)
            )

        self.slots = np.sort(
            to_numpy(
                texts_df.select("text")
                .mapInArrow(extract_slots, "slot int")
                .distinct()
                .toArrow()["slot"]
            )
        )
        self.slot_terms = np.unique(self.slots % COLUMNS, return_inverse=True)[
            1
        ].astype(np.int32)
        self.size = int(self.slot_terms.max(initial=-1)) + 1

    def terms(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the term ID of each token. Out-of-vocabulary tokens map to `size`."""
        slots = tokens.slots()
        indices = self.slots.searchsorted(slots).clip(max=len(self.slots) - 1)
        return np.where(
            self.slots[indices] == slots, self.slot_terms[indices], self.size
        ).take(tokens.numbers)


@dataclass(frozen=True)
class Passages:
    """Term IDs for a batch of texts, split into overlapping passages that cover every word.

    Passage i spans rows `firsts[i]` and `firsts[i] + 1` of `strides`, and starts at word `starts[i]` of text `rows[i]`.
    """

    strides: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, tokens: TokenizedTexts, vocabulary: Vocabulary, stride: int = STRIDE
    ) -> Passages:
        """Split texts into passages, padding the end with term `vocabulary.size + 1`. Texts without words have none."""
        lengths = np.diff(tokens.offsets)
        counts = np.where(lengths > 0, np.maximum((lengths - 1) // stride, 1), 0)
        offsets = lengths_to_offsets(counts + 1)
        strides = np.full((offsets[-1], stride), vocabulary.size + 1)
        strides.ravel()[concat_ranges(offsets[:-1] * stride, lengths)] = (
            vocabulary.terms(tokens)
        )
        return cls(
            strides,
            concat_ranges(offsets[:-1], counts),
            lengths_to_run_ids(counts),
            stride * concat_ranges(0, counts),
        )


def choose_strides(lengths: np.ndarray) -> np.ndarray:
    """Return a power-of-two stride, up to STRIDE, whose passage length roughly matches each text's word count."""
    return 1 << np.log2((lengths / 1.5).clip(1, STRIDE)).astype(int)


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings: each row of `vectors` is a term's direction in the truncated SVD space, scaled to its IDF.

    Rescaling is needed because truncation leaves rare terms, the most discriminative ones, with near-zero norms. An
    out-of-vocabulary word has no direction, but adds to the passage norm like an orthogonal term of `other_weight`.
    """

    vocabulary: Vocabulary
    vectors: np.ndarray
    other_weight: float

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, corpus: DataFrame, queries: DataFrame, rank: int
    ) -> LatentSpace:
        """Compute IDF weights from the `text` column of `corpus`, and factorise all passages of both DataFrames.

        The two inputs are weighted equally so that a large corpus does not dominate a small query set.
        """
        encoded = _EncodedCorpus.of(corpus, vocabulary)
        idf = encoded.idf
        _, components = randomised_svd(
            _build_tfidf_matrix(queries, vocabulary, idf),
            len(idf),
            rank,
            more_rows=encoded.gram_times,
        )
        encoded.stored.discard()
        directions = components / np.linalg.norm(
            components, axis=1, keepdims=True
        ).clip(1e-30)
        return cls(
            vocabulary,
            (idf[:, None] * directions).astype(np.float32),
            float(np.median(idf[:-2])),
        )

    def embed(self, tokens: TokenizedTexts, stride: int) -> tuple[Passages, np.ndarray]:
        """Return the passages for `stride` and their embeddings, whose dot products are cosine similarities."""
        passages = Passages.of(tokens, self.vocabulary, stride)
        sums = sum(self.vectors.take(terms, axis=0) for terms in passages.strides.T)
        oov_counts = np.count_nonzero(passages.strides == self.vocabulary.size, axis=1)
        embeddings, oov_counts = (
            values[passages.firsts] + values[passages.firsts + 1]
            for values in (sums, oov_counts)
        )
        norms = np.sqrt(
            np.einsum("ij,ij->i", embeddings, embeddings)
            + oov_counts * self.other_weight**2
        )
        return passages, embeddings / norms.clip(1e-30).astype(np.float32)[:, None]


@dataclass(frozen=True, eq=False)
class _EncodedCorpus:
    """A compact form of the `_build_tfidf_matrix` rows for a large corpus, built in a single scan of the text.

    `stored` uses two bytes per in-vocabulary word. `idf` is positive for each term, followed by zeros for the
    out-of-vocabulary and padding terms.
    """

    stored: MaterializedStep
    idf: np.ndarray
    passage_count: int

    @classmethod
    def of(cls, texts_df: DataFrame, vocabulary: Vocabulary) -> _EncodedCorpus:
        vocab_size = vocabulary.size
        write = batch_writer(_CHUNKS_SCHEMA)

        def encode_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield passages and document frequencies, with the document and passage counts as two extra terms."""
            for chunk in iter_chunks(batches):
                passages = Passages.of(TokenizedTexts.of(chunk["text"]), vocabulary)
                doc_indices = lengths_to_run_ids(
                    np.bincount(passages.rows, minlength=len(chunk)) + 1
                )
                postings = np.sort(
                    (doc_indices[:, None] << 32 | passages.strides)[
                        passages.strides < vocab_size
                    ]
                )
                counts = np.bincount(
                    postings[mark_run_starts(postings)] & 0xFFFFFFFF,
                    minlength=vocab_size + 2,
                )
                counts[vocab_size:] = len(chunk), len(passages.firsts)
                payload = pack(
                    (
                        passages.strides.astype(np.min_scalar_type(vocab_size + 1)),
                        passages.firsts.astype(np.int32),
                    )
                )
                yield write(
                    {
                        "payload": [payload],
                        "terms": [np.flatnonzero(counts)],
                        "counts": [counts[counts > 0]],
                    }
                )

        encoded = MaterializedStep(
            texts_df.select("text").mapInArrow(encode_passages, _CHUNKS_SCHEMA)
        )
        by_term = encoded.frame.select(
            F.inline(F.arrays_zip("terms", "counts"))
        ).groupBy("terms")
        totals = by_term.agg(F.sum("counts").alias("counts")).toArrow()
        frequencies = np.bincount(
            to_numpy(totals["terms"]), to_numpy(totals["counts"]), vocab_size + 2
        )
        idf = np.append(
            np.log((frequencies[vocab_size] + 2) / (frequencies[:vocab_size] + 1)),
            [0, 0],
        )

        def prepare_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload for batch in batches for payload in batch["payload"]
            ):
                yield pa.record_batch(
                    {"payload": [pack(_prepare_strides(idf, *unpack(payload)))]}
                )

        prepared = MaterializedStep(
            encoded.frame.select("payload").mapInArrow(
                prepare_payloads, "payload binary"
            )
        )
        encoded.discard()
        return cls(prepared, idf, int(frequencies[vocab_size + 1]))

    def gram_times(self, basis: np.ndarray) -> np.ndarray:
        """Return `X.T @ X @ basis`, where X is the TF-IDF matrix of all passages."""
        if not self.passage_count:
            return np.zeros(basis.shape)
        multiply = partial(
            _strided_gram_product, (self.idf[:, None] * basis).astype(np.float32)
        )
        product = reduce_rows(
            self.stored.frame,
            lambda block: sum(map(multiply, block["payload"])),
            fan_in=16,
        )
        return self.idf[:, None] * product / self.passage_count


def _prepare_strides(
    idf: np.ndarray, strides: np.ndarray, first_strides: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each stride's in-vocabulary terms, their count, and the inverse squared norm of the passage it starts."""
    terms = np.sort(
        np.hstack([strides[first_strides], strides[first_strides + 1]]).astype(np.int32)
    ).ravel()
    is_run_start = mark_run_starts(terms)
    is_run_start[:: 2 * STRIDE] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts, append=len(terms)) * idf[terms[run_starts]]
    squared_norms = np.bincount(
        first_strides[run_starts // (2 * STRIDE)], weights**2, len(strides)
    )
    scales = np.divide(
        1, squared_norms, out=np.zeros(len(strides)), where=squared_norms > 0
    ).astype(np.float32)
    is_known = strides < len(idf) - 2
    return (
        strides[is_known].astype(np.min_scalar_type(COLUMNS - 1)),
        is_known.sum(axis=1, dtype=np.uint8),
        scales,
    )


def _strided_gram_product(vectors: np.ndarray, payload: bytes) -> np.ndarray:
    """Compute the Gram product for a payload from `_prepare_strides`.

    Each stride is multiplied once, and the result is reused by the two passages that share it.
    """
    terms, lengths, scales = unpack(payload)
    strides = {
        "offsets": lengths_to_offsets(lengths),
        "columns": terms,
        "values": np.ones(len(terms), np.float32),
    }
    sums = sparse_matmul(strides, vectors)
    scores = sums[:-1] + sums[1:]
    scores *= scales[:-1, None]
    sums[:-1], sums[-1] = scores, 0
    sums[1:] += scores
    return sparse_transpose_matmul(strides, sums, len(vectors))


def _build_tfidf_matrix(
    texts_df: DataFrame, vocabulary: Vocabulary, idf: np.ndarray
) -> DataFrame:
    """Build one TF-IDF row per passage, scaled so that rows have equal norms and the matrix has unit Frobenius norm."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in (
            Passages.of(TokenizedTexts.of(chunk["text"]), vocabulary)
            for chunk in iter_chunks(batches)
        ):
            for first_strides in np.array_split(
                passages.firsts, 1 + len(passages.firsts) // 2_048
            ):
                terms = np.hstack(
                    [
                        passages.strides[first_strides],
                        passages.strides[first_strides + 1],
                    ]
                )
                squared_norms = (
                    (terms[:, :, None] == terms[:, None, :]).sum(axis=2)
                    * idf[terms] ** 2
                ).sum(axis=1)
                weights = idf[terms] / np.sqrt(squared_norms).clip(1e-30)[:, None]
                arrays = [
                    to_lists(values.ravel(), np.full(len(terms), 2 * STRIDE))
                    for values in (terms, weights)
                ]
                yield pa.record_batch(arrays, ["terms", "weights"])

    tfidf_df = materialize(
        repartition_small_scan(texts_df).mapInArrow(
            vectorize, "terms array<bigint>, weights array<double>"
        )
    )
    scale = max(tfidf_df.count(), 1) ** -0.5
    return tfidf_df.withColumn(
        "weights", F.transform("weights", lambda weight: weight * scale)
    )


def randomised_svd(
    matrix: DataFrame,
    num_columns: int,
    rank: int,
    num_passes: int = 3,
    more_rows: Callable[[np.ndarray], np.ndarray] = np.zeros_like,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` leading singular values and right singular vectors (Halko, Martinsson and Tropp 2011).

    `matrix` must have at least one sparse row, stored as equal-length `terms` and `weights` arrays. Weights of repeated
    terms are summed. In each pass, tasks multiply a random basis by their rows and then by the transpose, and only
    these products are aggregated. `more_rows` computes the same product for additional rows stored in another format.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (num_columns, min(rank + OVERSAMPLING, num_columns))
    )
    for _ in range(num_passes):
        basis = np.linalg.qr(sketch)[0].astype(np.float32)
        sketch = reduce_rows(matrix, partial(_gram_product, basis), fan_in=16).astype(
            float
        ) + more_rows(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _gram_product(basis: np.ndarray, block: Block) -> np.ndarray:
    terms, weights = block["terms"], block["weights"]
    scores = (
        (vector[terms] * weights).sum(axis=1, keepdims=True)
        for vector in np.ascontiguousarray(basis.T)
    )
    return np.array(
        [
            np.bincount(terms.ravel(), (weights * row).ravel(), len(basis))
            for row in scores
        ],
        np.float32,
    ).T
