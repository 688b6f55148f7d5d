"""Date gap detection for the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import schemas
from stallbook.catalog import entry_point
from stallbook.sources.tables import read_table

# Entity column of each table. Every entity is expected to have a row for each day.
ENTITY_COLUMNS = {
    schemas.AD_LEDGER: "campaign_id",
    schemas.SEARCH_HISTORY: "sku",
    schemas.RATING_HISTORY: "sku",
    schemas.POSITION_HISTORY: "category",
    schemas.OFFER_HISTORY: "sku_seller",
}


def missing_days(df: DataFrame, entity_column: str) -> DataFrame:
    """Return one row per range of missing days between an entity's first day and the table's latest day."""
    observed_days = (
        df.select(entity_column, "day")
        .distinct()
        .withColumn("latest", df.agg(F.max("day")).scalar())
    )
    next_day = f"lead(day) OVER (PARTITION BY {entity_column} ORDER BY day)"
    intervals = observed_days.selectExpr(
        "*", f"coalesce(date_sub({next_day}, 1), latest) AS gap_end"
    )
    return intervals.filter("gap_end > day").selectExpr(
        f"string({entity_column}) AS entity",
        "date_add(day, 1) AS gap_start",
        "gap_end",
        "datediff(gap_end, day) AS missing_days",
        "gap_end = latest AS still_open",
    )


@entry_point
def stored_table_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges to backfill for every campaign, SKU, category and offer."""
    gaps = (
        missing_days(read_table(spark, data_dir, table), entity_column).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, entity_column in ENTITY_COLUMNS.items()
    )
    return reduce(DataFrame.union, gaps)
