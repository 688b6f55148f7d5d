"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stallbook.schemas import Table
from stallbook.sql_definitions import sql_definitions

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def table_records(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple | Mapping]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Expected rows are tuples in the DataFrame's column order, or mappings that include all of its columns.
    """
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    for got, want in zip(actual_rows, sorted(expected_rows, key=_sort_key)):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{columns}\n got {got}\nwant {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


@cache
def _connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql_result(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    return _connection(data_dir).sql(sql_definitions()[query_name])


def _spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_spark_type(sql_type[:-2])}>"
    return _SPARK_TYPES.get(sql_type, sql_type.lower())


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named SQL definition run in DuckDB."""
    result = sql_result(data_dir, query_name)
    expected_dtypes = [
        (column, _spark_type(str(sql_type)))
        for column, sql_type in zip(result.columns, result.types)
    ]
    assert df.dtypes == expected_dtypes, f"\n got {df.dtypes}\nwant {expected_dtypes}"
    assert_rows(df, result.fetchall())


def sql_records(data_dir: str, query_name: str) -> list[dict]:
    result = sql_result(data_dir, query_name)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
