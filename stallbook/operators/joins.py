"""Joins with small inputs but skewed output, which adaptive query execution can't detect in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from stallbook.functions.measures import exprs
from stallbook.runtime import materialize_to_parquet

# Target output rows per tile (a cell of a hot key's salt grid). Each key is capped at a few tiles per task.
PAIRS_PER_TILE = 1_000_000
_TILES_PER_TASK = 4


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], max_tiles: int
) -> DataFrame:
    """Compute each hot key's salt bucket counts: ``_rows`` for the left side and ``_columns`` for the right."""
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        *exprs(
            "double(count_if(_is_left)) AS _left", "count_if(NOT _is_left) AS _right"
        )
    )
    num_tiles = f"least(_left * _right / {PAIRS_PER_TILE}, {max_tiles})"
    grid_rows = f"ceil(least(sqrt({num_tiles} * _left / _right), {num_tiles}, _left))"
    hot_keys = key_counts.filter(f"_left * _right > {PAIRS_PER_TILE}")
    return materialize_to_parquet(
        hot_keys.selectExpr(
            *on, f"{grid_rows} AS _rows", f"ceil({num_tiles} / {grid_rows}) AS _columns"
        )
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that detects hot keys and salts each one across a grid of tiles.

    Left rows are replicated across one grid row and right rows across one grid column, so each pair is joined
    in exactly one tile. Rows with other keys aren't replicated. Both inputs are read twice.
    """
    spark = left.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    salt_grids = _compute_salt_grids(left, right, on, _TILES_PER_TASK * num_partitions)
    salted_key = [*on, "_row", "_column"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(salt_grids, list(on), "left").fillna(
            1, ["_rows", "_columns"]
        )
        salted = with_grid.withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(f"{salt_col}s"))
        )
        return salted.withColumn(
            replica_col, expr(f"explode(sequence(0, {replica_col}s - 1))")
        ).repartition(num_partitions, *salted_key)

    salted_right = (
        add_salt(right, "_column", "_row")
        .drop("_rows", "_columns")
        .withColumn("_met", lit(True))
    )
    # A key with multiple grid columns always has a match, so drop unmatched replicas from tiles with no right rows.
    joined = (
        add_salt(left, "_row", "_column")
        .join(salted_right, salted_key, how)
        .filter("_met OR _columns = 1")
    )
    return joined.drop("_row", "_column", "_rows", "_columns", "_met")
