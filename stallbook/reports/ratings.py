"""Rating and review history reports. Each SKU has one row per day, which bounds its window partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import entry_point
from stallbook.functions.clock import week_start
from stallbook.schemas import RATING_HISTORY, RATING_WORKBOOKS
from stallbook.sources.tables import read_raw_table, read_table
from stallbook.sources.workbooks import read_ratings

_BY_DAY = "PARTITION BY sku ORDER BY day"


def rating_drops(history: DataFrame) -> DataFrame:
    """Return the days on which a SKU's rating is lower than on its previous rated day."""
    with_previous = history.filter(
        "rating IS NOT NULL AND NOT isnan(rating)"
    ).selectExpr(
        "sku",
        "day",
        "rating",
        f"lag(day) OVER ({_BY_DAY}) AS previous_day",
        f"lag(rating) OVER ({_BY_DAY}) AS previous_rating",
        f"max(rating) OVER ({_BY_DAY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_rating",
        f"reviews_qty - lag(reviews_qty) OVER ({_BY_DAY}) AS new_reviews",
    )
    return with_previous.filter("rating < previous_rating")


@entry_point
def rating_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every drop in a product's rating, with the number of new reviews and the previous peak."""
    return rating_drops(read_table(spark, data_dir, RATING_HISTORY))


def review_growth(history: DataFrame) -> DataFrame:
    """Compare each SKU's last review count of each week with its last count before that week."""
    review_counts = history.filter("reviews_qty IS NOT NULL").withColumn(
        "week_start", week_start("day")
    )
    is_last_in_week = (
        f"NOT lead(week_start) OVER ({_BY_DAY}) <=> week_start AS closes_week"
    )
    new_reviews = f"(reviews_qty - lag(reviews_qty) OVER ({_BY_DAY}))"
    latest_per_week = review_counts.selectExpr("*", is_last_in_week).filter(
        "closes_week"
    )
    return latest_per_week.selectExpr(
        "sku",
        "week_start",
        "day AS closing_day",
        "reviews_qty",
        "rating",
        f"{new_reviews} AS new_reviews",
        f"{new_reviews} / datediff(day, lag(day) OVER ({_BY_DAY})) AS reviews_per_day",
    )


@entry_point
def review_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new reviews per product and week, derived from the cumulative counts."""
    return review_growth(read_table(spark, data_dir, RATING_HISTORY))


def imputed_ratings(records: DataFrame) -> DataFrame:
    """Return workbook rows whose rating was missing, with the source row of each forward-filled value."""
    imputed = records.filter("sku IS NOT NULL AND NOT source_row_no <=> row_no")
    return imputed.select(
        "file_id", "row_no", "sku", "rating", "source_row_no", "source_sku"
    )


@entry_point
def rating_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every forward-filled rating to its source row, which may belong to a different product."""
    return imputed_ratings(
        read_ratings(read_raw_table(spark, data_dir, RATING_WORKBOOKS))
    )
