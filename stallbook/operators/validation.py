"""Row-level validation that flags invalid rows with an error reason instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# Error code of the placeholder row emitted for a valid capture with no items. It is not treated as a reject.
NO_ITEMS = "no_items"


def first_match_sql(cases: Mapping[str, str]) -> str:
    """Build a SQL CASE expression that returns the label of the first true condition, or null if none match."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{label}'" for label, condition in cases.items()
        )
        + " END"
    )


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that it is evaluated only once.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would re-parse
    every capture for each predicate. Filters on a generator's output stay above it, even if it emits one row.
    """
    computed = df.select(value.alias("_fenced"), "*")
    return computed.selectExpr(
        "* EXCEPT (_fenced)", f"explode(array(_fenced)) AS {col_name}"
    )


def with_error(df: DataFrame, error_sql: str, value_cols: Sequence[str]) -> DataFrame:
    """Add an ``error`` column computed from ``error_sql``, and null out ``value_cols`` in rows with an error."""
    flagged = with_pushdown_barrier(df, "error", expr(error_sql))
    return flagged.withColumns(
        {name: expr(f"if(error IS NULL, {name}, NULL)") for name in value_cols}
    )


def filter_valid(readings: DataFrame) -> DataFrame:
    return readings.filter("error IS NULL")


def mark_first_error(
    df: DataFrame, page_col: str, position_col: str, is_fatal: Column
) -> DataFrame:
    """Add ``stopped_at``, the position of each page's first fatal row, and ``reached``, true for rows before it.

    Each window partition is bounded: it holds the rows of one capture, which were parsed from a single value.
    """
    stopped_at = F.min(when(is_fatal, col(position_col))).over(
        Window.partitionBy(page_col)
    )
    flagged = df.withColumn("stopped_at", stopped_at)
    return flagged.withColumn(
        "reached", expr(f"stopped_at IS NULL OR {position_col} < stopped_at")
    )
