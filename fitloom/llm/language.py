"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. Each language is clustered into a few
centroids so that different scripts, spellings or genres need not share one mean. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if it is much farther from that centroid than training
texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike
from fitloom.functions.randomness import uniform
from fitloom.llm.runs import (
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
    to_lists,
)
from fitloom.llm.texts import (
    Strings,
    chunk_slices,
    iter_chunks,
    lowercase_code_points,
    prepare_for_python_tasks,
)
from fitloom.operators.linalg.blocks import to_numpy
from fitloom.runtime import collect_bounded, run_concurrently, local_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 16
"""N-grams are hashed into 2 ** FEATURE_BITS features regardless of corpus size, so centroids have a fixed size."""

LIMIT_SHARES = (0.1, 0.5)
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, n_grams bigint"

_NUM_FEATURES = 1 << FEATURE_BITS
_NUM_LENGTH_CLASSES = FEATURE_BITS + 1


@dataclass
class _SparseVectors:
    """Sparse row vectors stored contiguously. Row i occupies the next `sizes[i]` entries of `features` and `values`."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.sizes), values.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            values, lengths_to_offsets(self.sizes)[:-1][is_nonempty]
        )
        return totals

    def weighted(self, idf: np.ndarray) -> _SparseVectors:
        """Convert counts to L2-normalized TF-IDF vectors. Sublinear TF scaling keeps repeated lines from dominating."""
        weights = (1 + np.log(self.values.astype(np.float32))) * idf.take(self.features)
        return replace(
            self,
            values=weights
            / np.repeat(np.sqrt(self.sums(weights * weights)), self.sizes),
        )

    def cosines(self, centroids: Iterable[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [
                self.sums(centroid.take(self.features) * self.values)
                for centroid in centroids
            ]
        )


def _count_ngrams(texts: Strings, orders: Sequence[int]) -> _SparseVectors:
    """Count character n-grams in a chunk of texts, collapsing each run of non-letters into a single separator."""
    code_points, offsets = lowercase_code_points(texts, np.strings.isalpha)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    keep_mask = (code_points != 0) | mark_run_starts(code_points, row_prefixes)
    code_points = code_points[keep_mask]
    row_prefixes = row_prefixes[keep_mask]
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] + code_points[order - 1 :] + 1) * np.uint32(0x9E3779B1)
        if order in orders:
            start_prefixes = row_prefixes[: len(hashes)]
            keys.append(
                (start_prefixes | hashes >> (32 - FEATURE_BITS))[
                    start_prefixes == row_prefixes[order - 1 :]
                ]
            )
    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(mark_run_starts(sorted_keys))
    unique_keys = sorted_keys[starts].astype(np.int64)
    sizes = np.diff(
        np.searchsorted(unique_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    )
    return _SparseVectors(sizes, unique_keys & (_NUM_FEATURES - 1), counts)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Centroid i belongs to `languages[owners[i]]`.

    `radii[l, c]` is the maximum cosine distance accepted for language l and a text of about 2 ** c distinct n-grams.
    """

    orders: Sequence[int]
    idf: np.ndarray
    languages: list[str]
    owners: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        centroids_per_language: int = 4,
        sample_per_language: int = 1_000,
        orders: Sequence[int] = (2, 3),
        num_stddevs: float = 4.0,
    ) -> LanguageIdentifier:
        """Fit the classifier on (text, lang) rows. Rows with no label or no letters are ignored; duplicates are kept.

        Document frequencies and rejection thresholds are computed from all rows. Each language's centroids are fitted
        on at most `sample_per_language` distinct texts. A text is rejected if its cosine similarity is more than
        `num_stddevs` standard deviations below the mean for training texts of the same language and similar length. The
        threshold is clipped to the LIMIT_SHARES fractions of the mean, so heavy duplication cannot make it too strict.
        """
        if min(orders) < 2:
            raise ValueError("N-grams need at least two characters.")
        texts_df = documents.select(
            F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
        )
        labelled_df = prepare_for_python_tasks(
            texts_df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        )
        idf, sample_df = run_concurrently(
            documents.sparkSession,
            [
                lambda: _compute_idf(labelled_df, orders),
                lambda: _sample_per_language(labelled_df, sample_per_language),
            ],
        )

        def fit_centroids(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            parts = [
                vars(_count_ngrams(chunk["text"], orders).weighted(idf)).values()
                for chunk in iter_chunks(batches)
            ]
            centroids = _spherical_k_means(
                _SparseVectors(*map(np.concatenate, zip(*parts, strict=True))),
                centroids_per_language,
            )
            centroid_lists = to_lists(
                centroids.ravel(), np.full(len(centroids), _NUM_FEATURES)
            )
            yield pa.record_batch(
                {"lang": [key[0].as_py()] * len(centroids), "centroid": centroid_lists}
            )

        centroids_df = sample_df.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid array<float>"
        )
        table = centroids_df.toArrow().sort_by("lang")
        languages, centroid_labels = np.unique(
            to_numpy(table["lang"]), return_inverse=True
        )
        max_radii = np.ones((len(languages), _NUM_LENGTH_CLASSES))
        model = cls(
            orders,
            idf,
            languages.tolist(),
            centroid_labels,
            to_numpy(table["centroid"]),
            max_radii,
        )
        return replace(model, radii=1 - model._least_cosines(labelled_df, num_stddevs))

    def _least_cosines(self, labelled_df: DataFrame, num_stddevs: float) -> np.ndarray:
        """Compute the minimum accepted cosine similarity per language and length class.

        Thresholds come from correctly classified texts and are interpolated for length classes that have none.
        """
        predictions_df = labelled_df.select(
            "lang", self.classify("text").alias("found")
        ).select("lang", "found.*")
        # Avoid filtering on the prediction: predicate pushdown would classify every text a second time.
        correct_score = F.when(
            (F.col("lang") == F.col("lang_pred")) & (F.col("n_grams") > 0),
            F.col("score"),
        )
        stats_df = predictions_df.groupBy("lang", F.floor(F.log2("n_grams"))).agg(
            F.avg(correct_score), F.stddev_pop(correct_score)
        )
        thresholds = sorted(
            (
                lang,
                length_class,
                np.clip(mean - num_stddevs * stddev, *np.multiply(mean, LIMIT_SHARES)),
            )
            for lang, length_class, mean, stddev in stats_df.collect()
            if mean is not None
        )
        min_cosines = np.zeros((len(self.languages), _NUM_LENGTH_CLASSES))
        for row, language in zip(min_cosines, self.languages, strict=True):
            if observed := [
                (length_class, cosine)
                for lang, length_class, cosine in thresholds
                if lang == language
            ]:
                row[:] = np.interp(
                    np.arange(_NUM_LENGTH_CLASSES), *zip(*observed, strict=True)
                )
        return min_cosines

    def classify(self, text: ColumnLike) -> Column:
        """Classify each full text and return a PREDICTION_SCHEMA struct. `score` is the cosine similarity, from 0 to 1.

        `n_grams` is the number of distinct n-grams, the length measure used to select the rejection threshold.
        Null texts and texts without letters are labelled `und`, scored 0 and rejected. A model with no languages labels
        every text `und` but does not reject those that contain letters. Ties resolve to the first language by name.
        Other columns in the DataFrame have no effect, regardless of their names.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(texts[rows]) for rows in chunk_slices(texts)]
            )

        return F.arrow_udf(predict, PREDICTION_SCHEMA)(F.make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        counts = _count_ngrams(texts, self.orders)
        n_grams = counts.sizes
        labels = np.full(len(texts), UNDETERMINED)
        scores = np.zeros(len(texts))
        rejected = n_grams == 0
        if self.languages:
            cosines = counts.weighted(self.idf).cosines(self.centroids)
            language_ids = self.owners[cosines.argmax(axis=1)]
            scores = cosines.max(axis=1).astype(float).clip(0, 1)
            labels = np.where(rejected, labels, np.array(self.languages)[language_ids])
            rejected |= (
                1 - scores
                > self.radii[language_ids, np.log2(np.maximum(n_grams, 1)).astype(int)]
            )
        columns = {
            "lang_pred": labels.tolist(),
            "score": scores,
            "rejected": rejected,
            "n_grams": n_grams,
        }
        return pa.record_batch(columns).to_struct_array()


def _compute_idf(labelled_df: DataFrame, orders: Sequence[int]) -> np.ndarray:
    """Compute smoothed inverse document frequencies. An extra trailing feature holds the total document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches):
            doc_counts[:-1] += np.bincount(
                _count_ngrams(chunk["text"], orders).features, minlength=_NUM_FEATURES
            )
            doc_counts[-1] += len(chunk)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_partition, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.bincount(
        to_numpy(totals["feature"]), to_numpy(totals["documents"]), _NUM_FEATURES + 1
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language in hash order, downsampling before the shuffle."""
    hashed_df = labelled_df.withColumn("draw", uniform(0, "text"))
    rates_df = hashed_df.groupBy("lang").agg(
        (1.3 * sample_size / F.approx_count_distinct("draw")).alias("share")
    )
    local_rates_df = local_table(
        hashed_df.sparkSession,
        collect_bounded(rates_df, MAX_LANGUAGES, "languages"),
        rates_df.schema,
    )
    downsampled_df = (
        hashed_df.join(F.broadcast(local_rates_df), "lang")
        .filter(F.col("draw") < F.col("share"))
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        downsampled_df.withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .select("lang", "text")
    )


def _spherical_k_means(
    vectors: _SparseVectors, k: int, max_iter: int = 20, min_fraction: float = 0.05
) -> np.ndarray:
    """Fit up to k unit-length centroids with spherical k-means.

    Clusters with less than `min_fraction` (capped at 1 / k) of the rows are dropped, so noise and mislabelled texts do
    not get their own centroid.
    """
    num_rows = len(vectors.sizes)
    row_ids = lengths_to_run_ids(vectors.sizes)

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(
            vectors.features, vectors.values * member_mask[row_ids], _NUM_FEATURES
        )
        return (total / max(np.linalg.norm(total), 1e-30)).astype(np.float32)

    # Seed each additional centroid from the nearest neighbours of a long text that is far from the existing centroids.
    centroids = [compute_centroid(np.ones(num_rows))]
    min_size = min(min_fraction, 1 / k) * num_rows
    long_rows = np.flatnonzero(vectors.sizes >= np.quantile(vectors.sizes, 0.1))
    for _ in range(k - 1):
        rows_by_cosine = long_rows[
            np.argsort(vectors.cosines(centroids).max(axis=1)[long_rows], kind="stable")
        ]
        seed_cosines = vectors.cosines(
            [compute_centroid(np.arange(num_rows) == rows_by_cosine[int(min_size)])]
        )[:, 0]
        centroids.append(
            compute_centroid(seed_cosines >= np.quantile(seed_cosines, 1 - 1 / k))
        )
    labels = None
    for _ in range(max_iter):
        previous_labels, labels = labels, vectors.cosines(centroids).argmax(axis=1)
        centroids = [
            compute_centroid(labels == cluster)
            for cluster in np.flatnonzero(np.bincount(labels) >= min_size)
        ]
        if np.array_equal(previous_labels, labels):
            break
    return np.array(centroids)
