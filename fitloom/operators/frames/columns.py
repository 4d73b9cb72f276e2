"""Select, rename, cast and describe columns in bulk."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_by_position(df: DataFrame, positions: slice | Sequence[int]) -> DataFrame:
    """Select columns by position, given a slice or a sequence of indices."""
    positions = (
        range(len(df.columns))[positions] if isinstance(positions, slice) else positions
    )
    return df.select(*[df[position] for position in positions])


def clean_column_names(df: DataFrame) -> DataFrame:
    """Remove whitespace from column names and replace dots, which Spark parses as struct access, with underscores."""
    return df.toDF(*[re.sub(r"\s+", "", name).replace(".", "_") for name in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: F.col(name).try_cast(new_type) for name, new_type in types.items()}
    )


def map_columns(
    df: DataFrame,
    function: Callable[[Column], Column],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `function` to each named column, defaulting to all numeric columns."""
    return df.withColumns(
        {name: function(F.col(name)) for name in names or numeric_columns(df)}
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name and type, plus the DataFrame's row count."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.lit(column_type).alias("column_type")
        )
        for name, column_type in df.dtypes
    ]
    exploded = df.agg(F.count("*").alias("row_count")).select(
        "row_count", F.posexplode(F.array(*column_structs))
    )
    return exploded.select(F.col("pos").alias("column_index"), "col.*", "row_count")
