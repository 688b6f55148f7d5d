"""Offer price history reports. Each offer has one row per day, which bounds its window partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.operators.ordering import with_running_totals
from stallbook.runtime import checkpoint
from stallbook.schemas import OFFER_HISTORY
from stallbook.sources.tables import read_table

_BY_DAY = "PARTITION BY sku_seller ORDER BY day"


def price_intervals(history: DataFrame) -> DataFrame:
    """Collapse consecutive records with the same seller price into intervals. ``valid_to`` is exclusive."""
    price_changed = f"NOT my_price <=> lag(my_price) OVER ({_BY_DAY})"
    with_change_day = history.selectExpr(
        "*", f"if({price_changed}, day, NULL) AS change_day"
    )
    intervals = (
        with_change_day.selectExpr(
            "*", f"max(change_day) OVER ({_BY_DAY}) AS valid_from"
        )
        .groupBy("sku_seller", "valid_from", "my_price")
        .agg(
            *exprs(
                "count(*) AS observed_days",
                "min(price_in_display) AS lowest_display",
                "max(price_in_display) AS highest_display",
            )
        )
    )
    window = "OVER (PARTITION BY sku_seller ORDER BY valid_from)"
    return intervals.selectExpr(
        "sku_seller",
        "valid_from",
        f"lead(valid_from) {window} AS valid_to",
        "my_price",
        f"lag(my_price) {window} AS previous_price",
        "observed_days",
        "lowest_display",
        "highest_display",
    )


@entry_point
def offer_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller price's validity interval and the storefront price range within it."""
    return price_intervals(read_table(spark, data_dir, OFFER_HISTORY))


def price_calendar(history: DataFrame) -> DataFrame:
    """Return one row per day from each offer's first record to its last, forward-filling gaps."""
    intervals = history.withColumns(
        {
            "observed_day": col("day"),
            "until": expr(f"coalesce(lead(day) OVER ({_BY_DAY}) - 1, day)"),
        }
    )
    daily_prices = intervals.drop("day").selectExpr(
        "*", "explode(sequence(0, datediff(until, observed_day))) AS stale_days"
    )
    return daily_prices.withColumn(
        "day", date_add("observed_day", "stale_days")
    ).selectExpr(
        "sku_seller",
        "day",
        "observed_day",
        "stale_days",
        "my_price",
        "price_in_display",
        "cofinancing",
        f"min(price_in_display) OVER ({_BY_DAY} ROWS 29 PRECEDING) AS lowest_display_30d",
    )


@entry_point
def offer_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily prices per offer, forward-filling the days that monitoring missed."""
    return price_calendar(read_table(spark, data_dir, OFFER_HISTORY))


def cofinancing_summary(history: DataFrame) -> DataFrame:
    """Compute daily subsidy counts and exact quantiles, using a cumulative histogram of cofinancing ratios."""
    metrics = {
        "offers": "count(*)",
        "subsidised": "count_if(price_in_display < my_price)",
        "marked_up": "count_if(price_in_display > my_price)",
        "subsidy_total": "sum(if(price_in_display < my_price, my_price - price_in_display, 0))",
    }
    ratio_aggs = exprs(*(f"{sql} AS ratio_{name}" for name, sql in metrics.items()))
    histogram = checkpoint(history.groupBy("day", "cofinancing").agg(*ratio_aggs))
    daily_totals = histogram.groupBy("day").agg(
        *exprs(*(f"sum(ratio_{name}) AS {name}" for name in metrics))
    )
    cumulative_counts = with_running_totals(
        histogram, ["day"], ["cofinancing"], {"place": col("ratio_offers")}
    )
    quantile_aggs = (
        f"min(if(place * 100 >= offers * {percentile}, cofinancing, NULL)) AS cofinancing_p{percentile}"
        for percentile in (10, 50, 90)
    )
    return (
        cumulative_counts.join(daily_totals, "day")
        .groupBy("day", *metrics)
        .agg(*exprs(*quantile_aggs))
    )


@entry_point
def cofinancing_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily marketplace subsidies of seller prices across all offers."""
    return cofinancing_summary(read_table(spark, data_dir, OFFER_HISTORY))
