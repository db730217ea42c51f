"""Helpers for comparing results with each other and with their reference SQL definitions."""

import math
import os
from datetime import UTC, datetime

import duckdb

from martwatch.definitions import definition
from martwatch.sources.schemas import INPUT_SCHEMAS

# Columns whose values are not specified by the SQL definitions.
OPEN_COLUMNS = {"customer_sk", "product_sk", "order_sk", "order_item_sk", "description"}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, preserving row order and converting timestamps to naive UTC."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [tuple(map(_normalize_value, row)) for row in zip(*values)]


def assert_rows_equal(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        return left == right

    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_reference_query(name, folder):
    """Run the named SQL definition in DuckDB on the inputs in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = f"{folder}/{table}.parquet"
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(table)
        return connection.sql(definition(name)).to_arrow_table()
