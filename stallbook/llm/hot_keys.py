"""Skew-aware joins for data in which one key may account for a large fraction of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from stallbook.runtime import materialize_to_parquet

# Maximum number of keys to broadcast. The remaining keys use a shuffle join, which gives the same result.
MAX_BROADCAST_ROWS = 50_000


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` per ``key``, materialized to Parquet."""
    return materialize_to_parquet(df.groupBy(key).count())


def find_hot_keys(
    key_counts: DataFrame, max_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the keys with more than ``1 / max_keys`` of all rows. Fewer than ``max_keys`` keys can qualify."""
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    return key_counts.filter(col("count") > total_rows // max_keys).drop("count")


def skew_aware_lookup(
    df: DataFrame,
    key_counts: DataFrame,
    lookup_df: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``, using ``key_counts`` (the rows per key in ``df``) to handle skew.

    ``lookup_df`` can be any size but must have one narrow row per key. Hot keys use a broadcast join, so their
    rows are not shuffled. The remaining rows have no hot keys and use a sort-merge join.
    """
    join_key = key_counts.columns[0]
    hot_keys = find_hot_keys(key_counts, max_broadcast)
    hot_matches = lookup_df.join(broadcast(hot_keys), join_key, "left_semi")
    hot_lookup = broadcast(hot_keys.join(broadcast(hot_matches), join_key, "left"))
    cold_df = df.join(broadcast(hot_keys), join_key, "left_anti")
    return df.join(hot_lookup, join_key).unionByName(
        cold_df.join(lookup_df.hint("merge"), join_key, "left")
    )
