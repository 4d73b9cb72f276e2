"""Dictionary operations on map columns, independent of the `spark.sql.mapKeyDedupPolicy` setting."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike


def get(map_col: ColumnLike, key: Any, default: Any = None) -> Column:
    """Return the value for `key`, or `default` if the key is missing."""
    return F.when(
        F.map_contains_key(map_col, key), F.try_element_at(map_col, F.lit(key))
    ).otherwise(default)


def update(map_col: ColumnLike, updates: ColumnLike) -> Column:
    """Merge `updates` into the map, overwriting the values of existing keys."""
    merged = F.map_zip_with(
        _wrap_values(map_col),
        _wrap_values(updates),
        lambda _, old, new: F.coalesce(new, old),
    )
    return F.transform_values(merged, lambda _, wrapped: wrapped[0])


def _wrap_values(map_col: ColumnLike) -> Column:
    """Wrap each value in a single-element array to distinguish null values from missing keys."""
    return F.transform_values(map_col, lambda _, value: F.array(value))


def put(map_col: ColumnLike, key: Any, value: Any) -> Column:
    """Set `key` to `value`, overwriting any existing value."""
    return update(map_col, F.create_map(F.lit(key), F.lit(value)))


def put_if_absent(map_col: ColumnLike, key: Any, value: Any) -> Column:
    """Set `key` to `value` unless the key already exists."""
    return update(F.create_map(F.lit(key), F.lit(value)), map_col)


def delete(map_col: ColumnLike, *keys: Any) -> Column:
    """Remove the given keys from the map."""
    return F.map_filter(map_col, lambda key, _: ~key.isin(*keys))


def clear(map_col: ColumnLike) -> Column:
    """Return an empty map of the same type."""
    return F.map_filter(map_col, lambda key, value: F.lit(False))


def from_keys(keys: ColumnLike, value: Any) -> Column:
    """Build a map from each distinct non-null element of `keys` to `value`."""
    distinct_keys = F.array_distinct(F.array_compact(keys))
    return F.map_from_arrays(
        distinct_keys, F.array_repeat(F.lit(value), F.size(distinct_keys))
    )


def sorted_entries(map_col: ColumnLike) -> Column:
    """Return the (key, value) structs in ascending key order."""
    return F.sort_array(F.map_entries(map_col))


def equal(left: ColumnLike, right: ColumnLike) -> Column:
    """Check whether two maps contain the same entries, ignoring order."""
    return sorted_entries(left) == sorted_entries(right)
