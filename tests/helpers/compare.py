"""Helpers for comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.helpers.build import SCHEMAS


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_rows(rows):
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is None, round(v, 5) if isinstance(v, float) else v) for v in row
        ],
    )


def _is_close(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual, expected = (
        _sort_rows(
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir, **results):
    """Open a DuckDB connection with a view for each input table and each given result."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
