"""Ordered window functions that scale to groups of any size.

A window sorts each group in a single task, which fails when a group holds all or much of the table. Oversized
groups are range-partitioned into slices instead. The window then runs within each slice, and the aggregate of
the group's preceding slices is joined back from a table with at most one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from stallbook.runtime import checkpoint, materialize_to_parquet

# Maximum number of rows in a group that is sorted in a single task.
MAX_GROUP_ROWS = 200_000

Order = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    max_group_rows: int,
    group_fn: Transform,
    slice_fn: Transform,
) -> DataFrame:
    """Apply ``group_fn`` to groups that fit in one task, and ``slice_fn`` to the rest after adding ``_slice``.

    Range boundaries are sampled, so the slices are checkpointed to give every consumer the same partitioning.
    """

    def slice_and_apply(large_df: DataFrame) -> DataFrame:
        return slice_fn(
            checkpoint(
                large_df.repartitionByRange(*keys, *order).withColumn(
                    "_slice", spark_partition_id()
                )
            )
        )

    if not keys:
        return slice_and_apply(df)
    oversized = df.groupBy(*keys).count().filter(f"count > {max_group_rows}")
    if oversized.isEmpty():
        return group_fn(df)
    oversized_keys = materialize_to_parquet(
        oversized.select(struct(*keys).alias("_group"))
    )
    same_group = struct(*keys) == col("_group")
    small_df, large_df = (
        df.join(oversized_keys, same_group, how) for how in ("left_anti", "left_semi")
    )
    return group_fn(small_df).unionByName(slice_and_apply(large_df))


def _with_slice_prefix_aggregate(
    sliced: DataFrame, keys: Sequence[str], slice_agg: Column, merge_expr: Column
) -> DataFrame:
    """Add ``_carried``, the aggregate of the group's preceding slices.

    ``merge_expr`` reduces ``_earlier``, the ordered array of their ``slice_agg`` values. Only the first group
    in a slice can continue from an earlier one, so at most one row per slice is broadcast.
    """
    per_slice = sliced.groupBy(*keys, "_slice").agg(slice_agg.alias("summary"))
    per_group = per_slice.groupBy(*keys).agg(
        expr("sort_array(collect_list((_slice, summary))) AS slices")
    )
    later_slices = per_group.selectExpr(
        "*", "posexplode(slices._slice) AS (n, _slice)"
    ).filter("n > 0")
    prefix_aggs = later_slices.withColumn(
        "_earlier", expr("slice(slices.summary, 1, n)")
    ).select(struct(*keys, "_slice").alias("_part"), merge_expr.alias("_carried"))
    with_join_key = sliced.withColumn("_part", struct(*keys, "_slice"))
    return with_join_key.join(broadcast(prefix_aggs), "_part", "left").drop("_part")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a per-group running total of each non-null amount; ``lit(1)`` produces row numbers.

    ``order`` must be unique within a group. If ``keys`` is empty, the whole table is one group.
    """

    def running_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(amount).over(window) for name, amount in amounts.items()}

    def sum_across_slices(sliced: DataFrame) -> DataFrame:
        slice_agg = struct(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        agg_type = sliced.select(slice_agg).schema[0].dataType
        merge_expr = aggregate(
            expr("slice(_earlier, 2, size(_earlier))"),
            expr("_earlier[0]"),
            lambda acc, x: struct(*(acc[name] + x[name] for name in amounts)).cast(
                agg_type
            ),
        )
        totals = {
            name: local_sum + expr(f"coalesce(_carried.{name}, 0)")
            for name, local_sum in running_sums(*keys, "_slice").items()
        }
        return (
            _with_slice_prefix_aggregate(sliced, keys, slice_agg, merge_expr)
            .withColumns(totals)
            .drop("_slice", "_carried")
        )

    return _apply_by_group_size(
        df,
        keys,
        order,
        max_group_rows,
        lambda small_df: small_df.withColumns(running_sums(*keys)),
        sum_across_slices,
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_totals(df, keys, order, {output_col: lit(1)}, max_group_rows)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    input_col: str,
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the previous row's ``input_col`` within each group, sorted by ``order`` ascending.

    ``input_col`` must not contain nulls. The first row of each group gets null.
    """

    def lag_over(*partition_cols: str) -> Column:
        return lag(input_col).over(Window.partitionBy(*partition_cols).orderBy(*order))

    def lag_across_slices(sliced: DataFrame) -> DataFrame:
        with_prefix = _with_slice_prefix_aggregate(
            sliced, keys, max_by(input_col, struct(*order)), element_at("_earlier", -1)
        )
        return with_prefix.withColumn(
            output_col, coalesce(lag_over(*keys, "_slice"), "_carried")
        ).drop("_slice", "_carried")

    return _apply_by_group_size(
        df,
        keys,
        order,
        max_group_rows,
        lambda small_df: small_df.withColumn(output_col, lag_over(*keys)),
        lag_across_slices,
    )
