"""Tests for column functions against their Python and NumPy equivalents."""

import csv
import itertools
import math
from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.functions import arrays, maps, matrices, parsing, randomness, scalars, text
from fitloom.functions.messages import parse_message
from fitloom.runtime import local_table


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(schema, rows, *columns):
        df = local_table(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        ).coalesce(1)
        return [
            tuple(row) if len(columns) > 1 else row[0]
            for row in df.select(*columns).collect()
        ]

    return evaluate_columns


def test_floor_divide_and_modulo_match_divmod(evaluate):
    pairs = list(
        itertools.product([-7, 0, 7, 6, 2**63 - 1, 1 - 2**63], [-2, 3, 2**62 + 1])
    )
    columns = scalars.floor_divide("a", "b"), scalars.floor_modulo("a", "b")
    assert evaluate("a bigint, b bigint", pairs, *columns) == [
        divmod(*pair) for pair in pairs
    ]
    assert (
        evaluate("a bigint, b bigint", [(1, 0), (None, 2)], *columns)
        == [(None, None)] * 2
    )


def test_undefined_math_operations_return_null(evaluate):
    values = [None, math.nan, math.inf, -1.0, 0.0, 0.2, 1.0]
    assert evaluate("x double", values, scalars.finite_or_null("x")) == [
        None,
        None,
        None,
        -1,
        0,
        0.2,
        1,
    ]
    assert evaluate("x double", values, scalars.safe_log("x")) == [
        *[None] * 5,
        pytest.approx(math.log(0.2)),
        0,
    ]
    assert evaluate("x double", values, scalars.log_odds("x")) == [
        *[None] * 5,
        pytest.approx(math.log(0.25)),
        None,
    ]
    assert evaluate(
        "x double", [0.0, 4.0, None], scalars.safe_divide(F.lit(2), "x", fallback=-1)
    ) == [-1, 0.5, None]
    assert evaluate("x double", [-1e9, 0.0, 1e9], scalars.sigmoid("x")) == [0, 0.5, 1]
    assert evaluate("x double", [0.75], scalars.odds_ratio("x", F.lit(0.5))) == [3]


def test_recoding(evaluate):
    columns = (
        scalars.recode("x", {0: "a"}, "z"),
        scalars.choose("x", "pq"),
        scalars.bucketize("x", {1: "mid", 5: "top"}, "low"),
    )
    expected = [
        ("z", None, "low"),
        ("a", "p", "low"),
        ("z", "q", "mid"),
        ("z", None, "top"),
        (None, None, None),
    ]
    assert evaluate("x int", [-1, 0, 1, 5, None], *columns) == expected
    assert evaluate(
        "x int, y int", [(1, None), (1, 2)], scalars.row_sum("x", "y", default=10)
    ) == [11, 3]


def test_random_values_are_partition_independent_with_expected_moments(spark):
    columns = (
        randomness.uniform(1, "id"),
        randomness.normal(1, "id"),
        randomness.random_index(3, 1, "id"),
    )
    single_partition, multi_partition = (
        np.array(spark.range(0, 20_000, 1, n).select(*columns).collect())
        for n in (1, 7)
    )
    assert (single_partition == multi_partition).all()
    assert_allclose(
        [single_partition.mean(axis=0), single_partition.var(axis=0)],
        [[0.5, 0, 1], [1 / 12, 1, 2 / 3]],
        atol=0.03,
    )


def test_slice_array_matches_python_slicing(evaluate):
    lists = [[], [1], [1, None, 3, 4, 5, 6]]
    bounds = [None, -9, -2, 0, 1, 9]
    slices = list(itertools.product(bounds, bounds, [1, 2, -1, -3]))
    actual = evaluate(
        "a array<int>",
        lists,
        *[arrays.slice_array("a", *slice_args) for slice_args in slices],
    )
    assert actual == [
        tuple(values[slice(*slice_args)] for slice_args in slices) for values in lists
    ]


def test_array_and_set_operations(evaluate):
    cases = [
        (arrays.take("a", [0, -1, 9]), [2, 5, None]),
        (arrays.set_at("a", -2, 7), [2, None, 7, 5]),
        (arrays.delete_at("a"), [2, None, 2]),
        (arrays.remove_first("a", 2), [None, 2, 5]),
        (arrays.remove_first("a", 9), [2, None, 2, 5]),
        (arrays.count_of("a", 2), 2),
        (arrays.index_of("a", 9), None),
        (arrays.repeated("b", 2), [5, 6, 5, 6]),
        (arrays.compare("a", "b"), -1),
        (arrays.set_add("b", 6, 7), [5, 6, 7]),
        (arrays.set_discard("b", 6, 7), [5]),
        (arrays.is_disjoint("a", "b"), False),
        (arrays.is_subset("b", "a"), False),
        (arrays.dot("b", "b"), 61),
    ]
    columns, expected = zip(*cases, strict=True)
    assert evaluate(
        "a array<int>, b array<int>",
        [([2, None, 2, 5], [5, 6]), (None, None)],
        *columns,
    ) == [expected, (None,) * len(cases)]


def test_map_operations_distinguish_null_values_from_missing_keys(evaluate):
    cases = [
        (maps.get("m", "b", 0), None),
        (maps.get("m", "z", 0), 0),
        (maps.update("m", "n"), {"a": None, "b": None, "c": 3}),
        (maps.put("m", "a", 9), {"a": 9, "b": None}),
        (maps.put_if_absent("m", "b", 9), {"a": 1, "b": None}),
        (maps.delete("m", "a", "z"), {"b": None}),
        (maps.clear("m"), {}),
        (maps.from_keys(F.lit(["x", "x", "y"]), 0), {"x": 0, "y": 0}),
        (maps.equal("m", maps.put(maps.delete("m", "a"), "a", 1)), True),
        (maps.equal("m", "n"), False),
    ]
    columns, expected = zip(*cases, strict=True)
    assert evaluate(
        "m map<string,int>, n map<string,int>",
        [({"a": 1, "b": None}, {"a": None, "c": 3})],
        *columns,
    ) == [expected]


def test_matrix_operations_match_numpy(evaluate):
    m = np.arange(6).reshape(2, 3)
    v = np.array([9, 10])
    cases = [
        (matrices.reshape(F.flatten("m"), 3, 2), m.reshape(3, 2)),
        (matrices.block("m", slice(None, None, -1), slice(1, None)), m[::-1, 1:]),
        (matrices.column_at("m", -1), m[:, -1]),
        (matrices.gather_entries("m", [0, 1], [2, 0]), m[[0, 1], [2, 0]]),
        (matrices.filter_entries("m", lambda x: x > 1), m[m > 1]),
        (matrices.map_entries("m", lambda x: x * 2), m * 2),
        (matrices.combine("m", matrices.full(2, 3, 7), lambda x, y: x - y), m - 7),
        (matrices.add_to_columns("m", "v"), m + v[:, None]),
        (matrices.outer("v", "v"), np.outer(v, v)),
        (matrices.multiply(matrices.transpose("m"), "m"), m.T @ m),
        (matrices.multiply("m", matrices.identity(3)), m),
    ]
    columns, expected = zip(*cases, strict=True)
    assert evaluate(
        "m array<array<int>>, v array<int>", [(m.tolist(), v)], *columns
    ) == [tuple(array.tolist() for array in expected)]


def test_numbers_and_dates_are_parsed_strictly(evaluate):
    texts = [
        "+7",
        "-0.50",
        "2147483648",
        "1e3",
        ".5",
        "5.",
        "7\n",
        "٣",
        "NaN",
        "9" * 400,
        None,
    ]
    assert evaluate("t string", texts, parsing.parse_integer("t", "int")) == [
        7,
        *[None] * 10,
    ]
    assert evaluate("t string", texts, parsing.parse_decimal("t")) == [
        7,
        -0.5,
        2**31,
        *[None] * 8,
    ]
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09T00",
        "0000-01-01",
        "",
    ]
    assert evaluate("t string", date_strings, parsing.parse_date("t")) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_formatted_doubles_round_trip_exactly(evaluate):
    values = [
        0.0,
        21.5,
        1e7,
        -12345678.9,
        1e-3,
        -9.87e-4,
        1.2345678901234567e300,
        5e-324,
        None,
    ]
    assert (
        evaluate("x double", values, parsing.parse_decimal(parsing.format_decimal("x")))
        == values
    )


def test_split_fields_matches_csv_reader(evaluate):
    valid_lines = [
        "a,b",
        ",",
        '"a,b",""',
        '"say ""hi""", x ,',
        '5" disk,"y"',
        '""""',
        '"' + 'x""' * 20_000 + '",1',
    ]
    assert evaluate("t string", valid_lines, parsing.split_fields("t", ",")) == list(
        csv.reader(valid_lines)
    )
    assert (
        evaluate(
            "t string", ['"open,1', '1,"a""', '"a"b,1'], parsing.split_fields("t", ",")
        )
        == [None] * 3
    )


def test_sentence_splitting_and_tokenization(evaluate):
    texts = [" Dr. Été paid 3.5€!? \nOK…😀 ", " \t", None]
    assert evaluate("t string", texts, text.sentences("t")) == [
        ["Dr.", "Été paid 3.5€!?", "OK…😀"],
        [],
        None,
    ]
    assert evaluate(
        "t string",
        ["It's 3.5€!? 😀"],
        text.tokens("t"),
        text.wordpunct_tokens("t"),
        text.terms("t"),
    ) == [
        (
            ["It", "'", "s", "3", ".", "5", "€", "!", "?", "😀"],
            ["It", "'", "s", "3", ".", "5", "€!?", "😀"],
            ["it"],
        )
    ]
    assert evaluate(
        "t string", ["a b c d", "a b", None], text.ngrams(text.words("t"), 3)
    ) == [["a b c", "b c d"], [], None]


def test_parse_message(evaluate):
    # Synthetic test messages.
    raw_messages = [
        "H: 1\r\n\r\n\n> old\n new\n\n--\n\n-- \n> sig",
        "H: only header",
        "\n-- ",
        "",
        None,
    ]
    expected = [
        (" new\n\n--", 1, True),
        ("", 0, False),
        ("", 0, True),
        ("", 0, False),
        (None, 0, False),
    ]
    assert evaluate("t string", raw_messages, parse_message("t")) == expected
