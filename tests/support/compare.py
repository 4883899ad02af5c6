"""Helpers for comparing results as multisets of rows, ignoring order."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def as_dicts(result: DataFrame | pa.Table) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist()


def as_tuples(result) -> list[tuple]:
    rows = as_dicts(result) if isinstance(result, (DataFrame, pa.Table)) else result
    return [_normalize_value(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that rows match in any order. NaN equals NaN, and floats may differ by `tolerance`."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _matches(
            row, expected_row, tolerance
        ), f"found  {row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    rounded_floats = [
        repr(round(value, 4) + 0.0) for value in row if isinstance(value, float)
    ]
    return (
        exact_values,
        rounded_floats,
        [repr(value) for value in row if isinstance(value, tuple)],
    )


def _matches(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _matches(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return left == right or both_nan or abs(left - right) <= tolerance
    return left == right
