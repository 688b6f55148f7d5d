"""Forecast next-day spend per campaign."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, weekday

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.reports.ad_totals import daily_sums
from stallbook.runtime import run_concurrently, checkpoint
from stallbook.schemas import AD_LEDGER, Table
from stallbook.sinks.store import Store
from stallbook.sources.tables import read_table

TEST_DAYS = 7

# Number of observed days in the rolling median that estimates a campaign's spend level.
LEVEL_DAYS = 14

FORECAST_ERRORS = Table(
    "spend_forecast_errors",
    "test_rows bigint, forecast_error double, naive_error double",
)
NEXT_DAY_SPEND = Table(
    "next_day_spend", "campaign_id bigint, day date, forecast_spent double"
)

_CAMPAIGN_DAY_WINDOW = "PARTITION BY campaign_id ORDER BY day"


def _weekday_factors(
    daily_spend: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """For each forecast ``day``, map weekdays to seasonal factors: spend over its trailing 7-day average.

    Uses only earlier days. Factors are clamped to [0.5, 2] so that sparse history can't produce extreme values.
    """
    week_window = f"OVER ({_CAMPAIGN_DAY_WINDOW} RANGE 6 PRECEDING)"
    rolling = daily_spend.selectExpr(
        "day",
        "amount",
        f"avg(amount) {week_window} AS usual",
        f"count(*) {week_window} AS days",
    )
    daily_totals = (
        rolling.filter("days >= 5")
        .groupBy(col("day").alias("seen"))
        .sum("amount", "usual")
    )
    with_forecast_days = daily_totals.toDF("seen", "amount", "usual").withColumn(
        "day", explode(sequence(lit(first_day), lit(last_day)))
    )
    by_weekday = with_forecast_days.filter("seen < day").groupBy(
        "day", weekday("seen").alias("weekday")
    )
    factor_sql = "least(greatest(coalesce(try_divide(sum(amount), sum(usual)), 1), 0.5), 2) AS factor"
    factor_map_sql = "map_from_entries(collect_list((weekday, factor))) AS factors"
    return by_weekday.agg(expr(factor_sql)).groupBy("day").agg(expr(factor_map_sql))


def forecast_spend(
    daily_spend: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast each ``daily_spend`` row (campaign_id, day, spent) in a date range using only earlier days.

    The forecast is the campaign's level times a weekday factor shared by all campaigns. The level is the
    median of seasonally adjusted spend, which is robust to outlier days on which the budget ran out.
    """
    amounts = daily_spend.selectExpr("*", "double(spent) AS amount")
    lookback_window = f"OVER ({_CAMPAIGN_DAY_WINDOW} ROWS BETWEEN {LEVEL_DAYS} PRECEDING AND 1 PRECEDING)"
    with_history = amounts.selectExpr(
        "*",
        f"lag(spent) OVER ({_CAMPAIGN_DAY_WINDOW}) AS naive_spent",
        f"collect_list(struct(weekday(day) AS weekday, amount)) {lookback_window} AS past",
    )
    targets = with_history.filter(col("day").between(first_day, last_day)).filter(
        "naive_spent IS NOT NULL"
    )
    adjusted = targets.join(
        _weekday_factors(amounts, first_day, last_day), "day", "left"
    ).selectExpr(
        "*",
        "sort_array(transform(past, earlier -> earlier.amount / nvl(factors[earlier.weekday], 1))) AS levels",
    )
    level_sql = "(levels[(size(levels) - 1) DIV 2] + levels[size(levels) DIV 2]) / 2"
    forecast_sql = (
        f"greatest({level_sql} * nvl(factors[weekday(day)], 1), 0) AS forecast_spent"
    )
    return adjusted.selectExpr(
        "campaign_id", "day", "spent", "naive_spent", forecast_sql
    )


@entry_point
def campaign_spend_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the one-day-ahead forecast on the last seven complete days.

    Also writes the forecast for the ledger's latest, incomplete day, and the total absolute error of both
    the forecast and a naive baseline that repeats each campaign's previous day.
    """
    store = Store(spark, output_dir)
    daily_spend = checkpoint(
        daily_sums(read_table(spark, data_dir, AD_LEDGER), "spent")
    )
    latest_day = daily_spend.agg(F.max("day")).first()[0] or date.today()
    forecasts = checkpoint(
        forecast_spend(daily_spend, latest_day - timedelta(days=TEST_DAYS), latest_day)
    )
    backtest = forecasts.filter(col("day") < latest_day)
    error_exprs = exprs(
        "count(*) AS test_rows",
        "sum(abs(spent - forecast_spent)) AS forecast_error",
        "double(sum(abs(spent - naive_spent))) AS naive_error",
    )
    run_concurrently(
        spark,
        lambda: store[FORECAST_ERRORS].replace(backtest.agg(*error_exprs)),
        lambda: store[NEXT_DAY_SPEND].replace(
            forecasts.filter(col("day") == latest_day)
        ),
    )
    return backtest
