"""Helpers for comparing results regardless of row order."""

import json
import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def records(rows):
    """Return the rows of a DataFrame, Arrow table or list as dictionaries."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def select_columns(rows, columns):
    return [{column: row[column] for column in columns} for row in records(rows)]


def columns_by_document(rows, documents):
    """Return each column as an array aligned with `documents`, asserting one row per document."""
    rows = sorted(records(rows), key=lambda row: row["fiscaldocument"])
    assert [row["fiscaldocument"] for row in rows] == list(documents)
    return {
        name: np.array([row[name] for row in rows])
        for name in (rows[0] if rows else ())
    }


def group_rows_by(rows, column):
    groups = {}
    for row in records(rows):
        groups.setdefault(row[column], []).append(row)
    return groups


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.5f}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows (including duplicates) and column order match, ignoring row order."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)


def json_lines(folder):
    files = Path(folder).rglob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def json_arrays(folder):
    arrays = [json.loads(file.read_bytes()) for file in Path(folder).glob("part-*")]
    assert arrays and all(isinstance(array, list) for array in arrays)
    return [row for array in arrays for row in array]


def to_exported_json(rows):
    """Return the JSON objects expected from exporting these rows."""

    def is_exported(value):
        return math.isfinite(value) if isinstance(value, float) else value is not None

    def to_json_value(value):
        if isinstance(value, float):
            return float(round(Decimal(repr(value)), 4))
        return value.isoformat() if isinstance(value, date) else value

    return [
        {
            name.replace("fiscaldocument", "fiscalDocument"): to_json_value(value)
            for name, value in row.items()
            if is_exported(value)
        }
        for row in records(rows)
    ]
