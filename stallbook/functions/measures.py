"""Aggregate and ratio helpers shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and treating nulls as 0."""
    return exprs(*(f"coalesce(sum({column}), 0) AS {column}" for column in columns))


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null unless the denominator is positive."""
    return expr(
        f"CASE WHEN ({denominator}) > 0 THEN double({numerator}) / double({denominator}) END"
    )


def is_finite_positive(column: str) -> Column:
    """Check for a finite, positive value. Spark orders NaN above infinity, so one upper bound excludes both."""
    return expr(f"{column} > 0 AND {column} < double('Infinity')")
