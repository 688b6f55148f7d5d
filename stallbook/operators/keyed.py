"""Deduplication and merge operators for keyed tables.

All use map-side partial aggregation, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS picked")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"picked.`{name}`" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order`` ascending with nulls first."""
    return _pick_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by ``order`` ascending with nulls first."""
    return _pick_per_key(df, keys, order, "max_by")


def upsert(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``batch`` into ``existing``, keeping the latest row per key in full, including its nulls.

    Existing rows without the ``order`` columns are replaced by any matching batch row. Otherwise rows are
    compared by ``order``, so late-arriving data can't overwrite a newer record.
    """
    return last_per_key(
        existing.unionByName(batch, allowMissingColumns=True), keys, order
    )


def find_rows_to_insert(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows for an insert-only merge: the first batch row for each key not in ``existing``.

    An empty ``order`` assumes that batch rows with the same key are exact duplicates.
    """
    deduplicated = first_per_key(batch, keys, order) if order else batch.distinct()
    return deduplicated.join(existing.select(*keys), list(keys), "left_anti").select(
        *batch.columns
    )


def filter_by_batch_values(
    existing: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Return existing rows whose integer ``column`` value occurs in ``batch``. Triggers an action on ``batch``.

    The batch's min/max range is pushed down to the scan, where file statistics allow most of a long history
    to be skipped.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return existing.filter(col(column).between(min_value, max_value)).join(
        batch.select(column).distinct(), column, "left_semi"
    )
