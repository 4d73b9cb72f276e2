"""Tests for DataFrame operators against pandas, using low thresholds to exercise the large-group code paths."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.operators.frames import (
    columns,
    grouping,
    joins,
    missing,
    ordering,
    rows,
    sets,
)
from fitloom.runtime import collect_bounded, local_table
from tests.support import frame


@pytest.fixture(scope="module")
def skewed():
    """Return 300 rows skewed towards one group, with runs of missing values."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "a", "b", None], 300, p=[0.7, 0.1, 0.1, 0.1])
    values = np.where(rng.random(300) < 0.5, np.nan, rng.integers(-9, 9, 300))
    return pd.DataFrame({"id": np.arange(-150, 150) * 2**40, "g": groups, "v": values})


@pytest.fixture(scope="module")
def table(spark, skewed):
    return spark.createDataFrame(skewed).repartition(5)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_index_and_running_sums_span_slices(table, skewed, by):
    groups = skewed.groupby(by or np.zeros(300), dropna=False)
    indexed = frame(
        ordering.with_row_index(table, ["id"], by, size="n", slices=9), "id"
    )
    assert_allclose(
        indexed[["position", "n"]].T, [groups.cumcount(), groups.id.transform("size")]
    )

    running_sums = frame(
        ordering.with_running_sums(
            table, {"s": "v"}, ["id"], by, totals=True, slices=9
        ),
        "id",
    )
    assert_allclose(
        running_sums.s, groups.v.transform(lambda values: values.cumsum().ffill())
    )
    assert_allclose(running_sums.s_overall, groups.v.transform("sum"))
    assert_allclose(
        frame(
            ordering.with_last_non_null(table, {"f": "v"}, ["id"], by, slices=90), "id"
        ).f,
        groups.v.ffill(),
    )


def test_windows_span_chunk_boundaries(table, skewed):
    def build_window_columns(window):
        return {
            "back": F.lag("v", 3).over(window),
            "ahead": F.lead("v", 2).over(window),
        }

    groups = skewed.groupby("g", dropna=False).v
    actual = frame(
        ordering.with_bounded_window(
            table, build_window_columns, 3, ["id"], ["g"], chunk_rows=4
        ),
        "id",
    )
    assert_allclose(actual[["back", "ahead"]].T, [groups.shift(3), groups.shift(-2)])
    assert_allclose(
        frame(ordering.with_difference(table, "v", "d", ["id"], ["g"]), "id").d,
        groups.diff(),
    )
    assert_allclose(
        frame(ordering.with_rolling_mean(table, "v", "m", 2, ["id"]), "id").m,
        skewed.v.rolling(2).mean(),
    )


@pytest.mark.parametrize("limit", [None, 2])
def test_forward_and_backward_fill(table, skewed, limit):
    actual = frame(
        missing.fill_from_neighbours(table, ["id"], {"f": "v"}, {"b": "v"}, limit), "id"
    )
    assert_allclose(
        actual[["f", "b"]].T, [skewed.v.ffill(limit=limit), skewed.v.bfill(limit=limit)]
    )


def test_group_mean_imputation_and_drop_incomplete(spark, table, skewed):
    means = skewed.groupby("g", dropna=False).v.transform("mean")
    assert_allclose(
        frame(missing.fill_mean(table, {"v": "v"}, ["g"]), "id").v,
        skewed.v.fillna(means),
    )
    dirty_df = local_table(
        spark,
        [(1.0, "a"), (math.inf, "a"), (math.nan, "a"), (1.0, None)],
        "x double, t string",
    )
    assert missing.drop_incomplete(dirty_df).collect() == [(1.0, "a")]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "outer", "left_semi", "left_anti"]
)
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    left_keys = [1] * 40 + [2] * 2 + [3] * 9 + [4] * 20 + [6, 7] + [None] * 12
    right_keys = [1] * 2 + [2] * 30 + [3] * 9 + [5] * 20 + [6, 8] + [None] * 3
    left = local_table(
        spark, [(key, i % 7) for i, key in enumerate(left_keys)], "k int, a int"
    )
    right = local_table(
        spark, [(key, i % 7) for i, key in enumerate(right_keys)], "k int, b int"
    )
    unsalted_df = left.join(
        right, left.k.eqNullSafe(right.k) if null_safe else left.k == right.k, how
    )
    expected = (
        unsalted_df
        if "_" in how
        else unsalted_df.select(F.coalesce(left.k, right.k), "a", "b")
    )
    assert Counter(
        joins.salted_join(left, right, ["k"], how, null_safe, hot_rows=5).collect()
    ) == Counter(expected.collect())


def test_lookup_join_broadcasts_only_below_size_threshold(spark, table, capsys):
    names_df = local_table(spark, [("hot", "x"), ("a", "y")], "g string, name string")
    results = []
    for threshold, join_strategy in (
        (1_000, "BroadcastHashJoin"),
        (10, "SortMergeJoin"),
    ):
        joined_df = joins.lookup_join(table, names_df, ["g"], broadcast_bytes=threshold)
        joined_df.explain()
        assert join_strategy in capsys.readouterr().out
        results.append(Counter(joined_df.collect()))
    assert results[0] == results[1]
    assert (
        joins.keep_matching(table, names_df, ["g"]).count()
        + joins.drop_matching(table, names_df, ["g"]).count()
        == 300
    )


def test_lookup_join_salts_hot_keys_from_frequency_column(spark, table, capsys):
    counts_df = local_table(
        spark, [("hot", 10 * joins.HOT_KEY_ROWS), ("a", 1)], "g string, uses bigint"
    )
    joined_df = joins.lookup_join(
        table, counts_df, ["g"], frequency="uses", broadcast_bytes=0
    )
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert Counter(joined_df.collect()) == Counter(
        table.join(counts_df, "g", "left").collect()
    )


def test_join_by_position_with_shorter_right_side(spark):
    left, right = (
        local_table(spark, [(value,) for value in values], "v int")
        for values in ([30, 10, 20], [2, 1])
    )
    joined_df = joins.join_by_position(left, right, ["v"], ["v"], how="left")
    assert (joined_df.columns, sorted(joined_df.collect())) == (
        ["row_index", "v_x", "v_y"],
        [(0, 10, 1), (1, 20, 2), (2, 30, None)],
    )


def test_row_selection_and_deduplication(table, skewed):
    ordered = skewed.sort_values(["v", "id"])
    assert [
        row.id for row in rows.head(table, ["v", "id"]).collect()
    ] == ordered.head().id.tolist()
    assert [
        row.id for row in rows.tail(table, ["v", "id"]).collect()
    ] == ordered.tail().id.tolist()
    for positions in (range(3, 20, 4), range(9, 2, -3), range(0), [1, 2, 4]):
        assert frame(
            rows.rows_at(table, ["id"], positions), "id"
        ).id.tolist() == sorted(skewed.id[list(positions)])
    for subset, keep in ((None, "first"), (["g"], "last")):
        expected = skewed.drop_duplicates(subset or ["g", "v"], keep=keep).id.tolist()
        assert (
            frame(rows.drop_duplicates(table, "id", subset, keep), "id").id.tolist()
            == expected
        )


def test_top_per_group_applies_limit_before_shuffle(table, capsys):
    rows.top_per_group(table, ["g"], ["id"], 2).explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_column_helpers(spark):
    df = local_table(
        spark,
        [("1", 2.0, 3), ("x", 4.0, 5)],
        "`Sepal.Length` string, `petal width` double, n int",
    )
    cleaned_df = columns.clean_column_names(df)
    assert columns.select_by_position(cleaned_df, [-1, 0]).columns == [
        "n",
        "Sepal_Length",
    ]
    assert columns.select_by_position(df, slice(1, None)).columns == [
        "petal width",
        "n",
    ]
    numeric_df = columns.cast_columns(cleaned_df, {"Sepal_Length": "int"})
    assert columns.map_columns(numeric_df, lambda value: value * 2).collect() == [
        (2, 4, 6),
        (None, 8, 10),
    ]


def test_set_operations(spark):
    left, right = (
        local_table(spark, [(value,) for value in values], "v int")
        for values in ([1, 1, 2, None], [2, 3, None])
    )
    actual = {
        name: Counter(row.v for row in sets.set_operation(left, right, name).collect())
        for name in sets.OPERATIONS
    }
    assert actual == {
        name: Counter(getattr({1, 2, None}, name)({2, 3, None}))
        for name in sets.OPERATIONS
    }
    assert sets.set_relations(
        sets.membership_counts(left.filter("v = 2"), right)
    ).first() == (False, True, False)


def test_pivot_and_transpose(spark):
    df = local_table(
        spark,
        [
            ("r", "a", 1.0),
            ("r", "a", 3.0),
            ("r", "b", math.nan),
            ("s", "b", 5.0),
            (None, "c", 1.0),
        ],
        "i string, c string, v double",
    )
    pivot_df = grouping.pivot_table(df, ["i"], "c", "v")
    assert (pivot_df.columns, sorted(pivot_df.collect())) == (
        ["i", "a", "b"],
        [("r", 2.0, None), ("s", None, 5.0)],
    )
    transposed_df = grouping.transpose(pivot_df, "i")
    assert (transposed_df.columns, sorted(transposed_df.collect())) == (
        ["measure", "r", "s"],
        [("a", 2.0, None), ("b", None, 5.0)],
    )


def test_collect_bounded_raises_when_limit_exceeded(table):
    with pytest.raises(ValueError, match="at most 10 classes"):
        collect_bounded(table, 10, "classes")
