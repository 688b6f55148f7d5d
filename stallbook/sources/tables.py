"""Read input tables, each either a ``<name>.parquet`` file or a stored table maintained by the load jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.folders import Folder
from stallbook.runtime import run_concurrently, ensure_parallelism
from stallbook.schemas import Table
from stallbook.sinks.store import StoredTable


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return (
        Folder(spark, data_dir).has(f"{table.name}.parquet")
        or StoredTable(spark, data_dir, table).exists()
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. A stored table takes precedence over its seed Parquet file."""
    stored_table = StoredTable(spark, data_dir, table)
    if stored_table.exists():
        return stored_table.read()
    return spark.read.schema(table.ddl).parquet(f"{stored_table.folder.path}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table with enough partitions to parse it on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, table))


def _find_schema_mismatches(
    spark: SparkSession, data_dir: str, table: Table
) -> list[str]:
    stored_table = StoredTable(spark, data_dir, table)
    if stored_table.exists():
        return []
    actual_types = dict(
        spark.read.parquet(f"{stored_table.folder.path}.parquet").dtypes
    )
    return [
        f"{table.name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in table.types.items()
        if actual_types.get(column) != expected_type
    ]


def check_schemas(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Validate input schemas so that a job can fail before writing anything.

    Reading with an explicit schema would otherwise silently fill missing columns with nulls.
    """
    per_table = run_concurrently(
        spark,
        *(partial(_find_schema_mismatches, spark, data_dir, table) for table in tables),
    )
    if mismatches := [
        mismatch for table_mismatches in per_table for mismatch in table_mismatches
    ]:
        raise SchemaMismatch("; ".join(mismatches))
