"""Dot products of long-tail (rarely rated) items with all other items, computed and consumed within a task.

Nearly all co-rated item pairs involve a long-tail item, and each such pair has few users in common, so a table of these
pairs would be many times larger than the ratings. However, an item's dot products and prediction errors depend only on
the rows of the users who rated it. User rows are therefore shuffled to item groups, and each task outputs only the
requested products for its group. Rows are shuffled as compressed batches, which are smaller than individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.linalg.blocks import Block, batch_writer, cogroup_tiles, to_numpy
from fitloom.operators.linalg.sparse import compress, entry_row_indices
from fitloom.operators.recommend.matrix import RatingMatrix
from fitloom.runtime import MaterializedStep, materialize, task_count

LONG_TAIL_LOAD = 1 << 21
"""Maximum load of a long-tail item. An item's *load* is the total number of ratings by the users who rated it."""

_FEW_ENTRIES, _GROUP_ENTRIES = 1 << 19, 1 << 23
_PAIRS_PER_BATCH = 1 << 17
_GROUP_PAYLOAD_SCHEMA = "group bigint, payload binary"
_PRODUCT_SCHEMA = "id int, columns array<int>, values array<double>, peak double, squared_error double, rated_count bigint"


@dataclass(frozen=True, eq=False)
class LongTailItems:
    """The long-tail columns, from index `start` onwards, and the `load` of each. Earlier panels hold popular items."""

    start: int
    loads: DataFrame

    @classmethod
    def of(cls, matrix: RatingMatrix) -> LongTailItems | None:
        """Return the long-tail items, or None if every panel is popular (the first always is).

        Also returns None if the matrix has heavy users, because they are not included in `matrix.rows`.
        """
        if matrix.panel_count <= 1 or matrix.has_busy_users:
            return None
        entries = matrix.rows.withColumn("load", F.size("columns")).select(
            F.explode("columns").alias("column"), "load"
        )
        loads = materialize(entries.groupBy("column").agg(F.sum("load").alias("load")))
        last_popular = (
            loads.filter(F.col("load") > LONG_TAIL_LOAD).agg(F.max("column")).first()[0]
            or 0
        )
        start = (last_popular // matrix.panel_items + 1) * matrix.panel_items
        return (
            cls(start, loads.filter(F.col("column") >= start))
            if start < matrix.item_count
            else None
        )

    def with_popular(self, users: DataFrame) -> DataFrame:
        """Return a sparse row of dot products with the popular columns for each long-tail column (`id`).

        Each user's contribution is divided by the L2 norm of that user's row. `peak` is the largest product with
        another long-tail column. `squared_error` and `rated_count` cover the raters who have an `offset` and a
        `scale`, using the prediction offset + scale * dot(user's row, all of the column's products).
        """
        raters = users.withColumn(
            "own", F.filter("columns", lambda column_index: column_index >= self.start)
        )
        return _column_products(raters, self.loads, range(self.start))

    def among_themselves(
        self, users: DataFrame, requested_items: DataFrame
    ) -> DataFrame:
        """Return a sparse row of dot products with the long-tail columns for each `column` in `requested_items`."""
        loads = materialize(self.loads.join(requested_items, "column", "left_semi"))
        entries = lookup_join(
            users.select("*", F.explode("columns").alias("column")),
            loads,
            ["column"],
            "inner",
        )
        user_items = (
            entries.groupBy("id")
            .agg(F.collect_list("column").alias("own"))
            .withColumnRenamed("id", "rater")
        )
        return _column_products(
            users.join(user_items, F.col("id").eqNullSafe(F.col("rater"))),
            loads,
            range(self.start, 1 << 31),
        )


def _column_products(
    raters: DataFrame, loads: DataFrame, output_columns: range
) -> DataFrame:
    """Compute dot products between the columns in `loads` and `output_columns`, as `_PRODUCT_SCHEMA` rows.

    Each user row is replicated once per group that contains an item from its `own` column.
    """
    spark = raters.sparkSession
    write_batch = batch_writer(_PRODUCT_SCHEMA)
    num_groups = task_count(
        spark, loads.agg(F.sum("load")).first()[0] or 0, _FEW_ENTRIES, _GROUP_ENTRIES
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PRODUCT_SCHEMA))

    def get_group_id(column_index: Column) -> Column:
        return F.pmod(F.xxhash64(column_index), F.lit(num_groups))

    def multiply_group(key: tuple, payloads: pa.Table, items: pa.Table) -> pa.Table:
        rows = pa.concat_tables(map(_deserialise_table, payloads["payload"]))
        block = compress(rows["columns"], rows["values"]) | {
            name: to_numpy(rows[name]) for name in ("offset", "scale")
        }
        block["row"] = entry_row_indices(block)
        block["weight"] = 1 / np.sqrt(np.bincount(block["row"], block["values"] ** 2))
        batches = _batch_entries_by_load(block, to_numpy(items["column"]))
        return pa.Table.from_batches(
            [
                write_batch(_multiply_batch(block, indices, output_columns))
                for indices in batches
            ],
            arrow_schema,
        )

    group_ids = F.array_distinct(F.transform("own", get_group_id)).alias("groups")
    payloads = raters.select(
        group_ids, "columns", "values", "offset", "scale"
    ).mapInArrow(_serialise_by_group, _GROUP_PAYLOAD_SCHEMA)
    items = loads.select(get_group_id(F.col("column")).alias("group"), "column")
    return MaterializedStep(
        cogroup_tiles(
            payloads, items, ["group"], 3 * num_groups, multiply_group, _PRODUCT_SCHEMA
        )
    ).frame


def _serialise_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by the IDs in `groups` and yield one compressed `_GROUP_PAYLOAD_SCHEMA` record per group."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        group_ids = to_numpy(batch["groups"].flatten())
        data = batch.drop_columns(["groups"])
        order = np.argsort(group_ids, kind="stable")
        unique_ids, starts = np.unique(group_ids[order], return_index=True)
        rows_by_group = np.split(
            to_numpy(batch["groups"].value_parent_indices())[order], starts
        )[1:]
        for group_id, rows in zip(unique_ids.tolist(), rows_by_group, strict=True):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), data.schema, options=options
            ) as writer:
                writer.write_batch(data.take(rows))
            yield pa.record_batch(
                {"group": [group_id], "payload": [sink.getvalue().to_pybytes()]}
            )


def _deserialise_table(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _batch_entries_by_load(block: Block, columns: np.ndarray) -> list[np.ndarray]:
    """Batch the entry indices of `columns` to a load of about `_PAIRS_PER_BATCH` each, without splitting a column."""
    entry_indices = np.flatnonzero(np.isin(block["columns"], columns))
    entry_indices = entry_indices[
        np.argsort(block["columns"][entry_indices], kind="stable")
    ]
    column_starts = np.flatnonzero(np.diff(block["columns"][entry_indices], prepend=-1))
    batch_ids = (
        np.diff(block["offsets"])[block["row"][entry_indices]].cumsum()[column_starts]
        // _PAIRS_PER_BATCH
    )
    return np.split(
        entry_indices, column_starts[1 + np.flatnonzero(np.diff(batch_ids))]
    )


def _multiply_batch(
    block: Block, entry_indices: np.ndarray, output_columns: range
) -> dict:
    """Compute the `_PRODUCT_SCHEMA` fields for one batch by pairing each entry with every entry in the same row."""
    rows = block["row"][entry_indices]
    ratings = block["values"][entry_indices]
    columns, column_indices = np.unique(
        block["columns"][entry_indices], return_inverse=True
    )
    lengths = block["offsets"][rows + 1] - block["offsets"][rows]
    starts = lengths.cumsum() - lengths
    paired_entries = np.arange(lengths.sum()) + (
        block["offsets"][rows] - starts
    ).repeat(lengths)
    values = block["values"].take(paired_entries)
    pair_keys, pair_indices = np.unique(
        (column_indices << 32).repeat(lengths) | block["columns"].take(paired_entries),
        return_inverse=True,
    )
    products = np.bincount(
        pair_indices, (block["weight"][rows] * ratings).repeat(lengths) * values
    )

    predicted = block["offset"][rows] + block["scale"][rows] * np.add.reduceat(
        values * products.take(pair_indices), starts
    )
    is_scored = ~np.isnan(block["scale"][rows])
    left_indices = pair_keys >> 32
    right_columns = pair_keys & 0xFFFFFFFF
    in_output = (right_columns >= output_columns.start) & (
        right_columns < output_columns.stop
    )
    excluded_products = np.where(
        in_output | (right_columns == columns[left_indices]), 0, products
    )
    split_points = left_indices[in_output].searchsorted(np.arange(1, len(columns)))
    return {
        "id": columns,
        "columns": np.split(right_columns[in_output].astype(np.int32), split_points),
        "values": np.split(products[in_output], split_points),
        "peak": np.maximum.reduceat(
            excluded_products, left_indices.searchsorted(np.arange(len(columns)))
        ),
        "squared_error": np.bincount(
            column_indices, np.where(is_scored, predicted - ratings, 0) ** 2
        ),
        "rated_count": np.bincount(column_indices[is_scored], minlength=len(columns)),
    }
