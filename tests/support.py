"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame,
    expected: pa.Table | DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual_table = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert actual_table.column_names == expected.column_names
        assert list(map(_normalize_type, actual_table.schema.types)) == list(
            map(_normalize_type, expected.schema.types)
        )
        expected = _to_tuples(expected)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (_to_tuples(actual_table), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> list:
    """Build a sort key from the int, string and datetime values, which identify rows in every result."""
    return [
        (1, value) if isinstance(value, int | str | datetime) else (0, 0)
        for value in row
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
