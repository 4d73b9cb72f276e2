"""Test helpers for reading tables without Spark and comparing results."""

import json
import math
import os
import time
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.runtime import local_table


def read_pandas(data_dir, name, exact=False):
    """Read a Parquet table into pandas. With `exact`, integer columns containing nulls are not cast to float."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas(
        integer_object_nulls=exact
    )


def write_table(data_dir, name, schema, rows, part=None):
    """Write a table to `data_dir` as a single Parquet file or, with `part`, add a part file to its directory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path = Path(data_dir, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )
    return str(data_dir)


def write_columns(data_dir, name, sample_dir, columns):
    """Write `columns` using the schema of table `name` in `sample_dir`, filling missing columns with nulls."""
    rows = [
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]
    schema = pa.schema(
        [
            field.with_nullable(True)
            for field in pq.read_schema(f"{sample_dir}/{name}.parquet")
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")


def read_report(report_dir, name):
    """Read a job's report as a pandas DataFrame, or its metrics as a dictionary."""
    if Path(report_dir, f"{name}.json").exists():
        return json.loads(Path(report_dir, f"{name}.json").read_text())
    lines = (
        line
        for part in Path(report_dir, name).glob("part-*")
        for line in part.read_text().splitlines()
    )
    return pd.DataFrame(map(json.loads, lines))


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def frame(df, *key):
    """Convert `df` to pandas, sort by the key columns and assert that the key is unique."""
    pandas_df = df.toPandas().sort_values(list(key), ignore_index=True)
    assert not pandas_df.duplicated(list(key)).any()
    return pandas_df


def file_sizes(directory):
    """Return the size of each file under `directory`, skipping files deleted during the scan."""
    sizes = {}
    for path in (
        Path(parent, name) for parent, _, names in os.walk(directory) for name in names
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def measure_leftover_bytes(spark, action):
    """Run `action` and return its result and the bytes of checkpoint and shuffle files it leaves in a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    directories = [spark.conf.get("spark.checkpoint.dir"), *local_dirs]
    existing_paths = {
        path for directory in directories for path in file_sizes(directory)
    }
    result = action()
    # Shuffle files are removed asynchronously.
    time.sleep(0.5)
    return result, sum(
        size
        for directory in directories
        for path, size in file_sizes(directory).items()
        if path not in existing_paths
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    return left == right


def _sorted_rows(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or is_close(actual_row, expected_row), (
            actual_row,
            expected_row,
        )


def standardized(values, fit_on=slice(None)):
    std = values[fit_on].std(axis=0)
    return (values - values[fit_on].mean(axis=0)) / np.where(std > 0, std, 1)


def pairwise_squared_distances(left, right):
    return sum(
        (a[:, None] - b[None, :]) ** 2 for a, b in zip(left.T, right.T, strict=True)
    )


def auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() / 2 + 0.5


def logistic(margins):
    return 1 / (1 + np.exp(-margins))


def add_intercept_column(values):
    return np.column_stack([np.ones(len(values)), values])


def fit_logistic(features, labels, c):
    """Fit L2-regularized logistic regression with damped Newton steps and return the intercept and weights."""
    design = add_intercept_column(features)
    coefficients = np.zeros(design.shape[1])
    ridge = np.diag([0.0] + [1 / c] * features.shape[1])
    for _ in range(200):
        p = logistic(design @ coefficients)
        hessian = design.T * (p * (1 - p)) @ design + ridge
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design.T @ (p - labels) + ridge @ coefficients
        )
    return coefficients


def make_examples(spark, features, labels=None, folds=None):
    """Create an examples DataFrame with IDs starting at 0. By default, every row is a training row of class 0."""
    labels, folds = (
        np.zeros(len(features), int) if values is None else values
        for values in (labels, folds)
    )
    rows = zip(
        range(len(features)),
        np.asarray(features, float),
        map(int, labels),
        map(int, folds),
        strict=True,
    )
    return local_table(
        spark, rows, "id bigint, features array<double>, label int, fold int"
    )
