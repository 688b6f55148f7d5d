"""Advertising metrics aggregated by campaign and day, and over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, desc, expr, inline, lit

from stallbook.catalog import entry_point
from stallbook.functions.clock import calendar_periods
from stallbook.functions.measures import exprs, ratio, sum_columns
from stallbook.operators.ordering import with_running_totals
from stallbook.operators.validation import with_pushdown_barrier
from stallbook.runtime import checkpoint
from stallbook.schemas import AD_LEDGER, AD_MEASURES
from stallbook.sources.tables import read_table

MONEY_TOTAL = "decimal(28,2)"


def daily_sums(ledger: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` by campaign and day, limiting per-campaign window partitions to one row per day."""
    return ledger.groupBy("campaign_id", "day").agg(*sum_columns(*measures))


def _trailing_window_sql(start_days_ago: int, end_days_ago: int) -> str:
    frame = f"RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING"
    return f"OVER (PARTITION BY campaign_id ORDER BY day {frame})"


def day_totals(ledger: DataFrame) -> DataFrame:
    """Compute daily totals and efficiency ratios per campaign. A correction is a poll with a negative increment."""
    count_aggs = exprs(
        "count(*) AS polls",
        f"count_if(least({', '.join(AD_MEASURES)}) < 0) AS corrections",
    )
    totals = ledger.groupBy("day", "campaign_id").agg(
        *count_aggs, *sum_columns(*AD_MEASURES)
    )
    return totals.withColumns(
        {
            "click_rate": ratio("clicks", "views"),
            "cost_per_click": ratio("spent", "clicks"),
            "cost_per_order": ratio("spent", "orders"),
            "cost_share": ratio("spent", "revenue"),
        }
    )


@entry_point
def campaign_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the advertising dashboard's base table of daily totals and ratios per campaign."""
    return day_totals(read_table(spark, data_dir, AD_LEDGER))


def period_totals(ledger: DataFrame) -> DataFrame:
    """Compute totals and exact campaign counts at the 'day', 'week', 'month' and 'all' grains."""
    periods = array_append(
        calendar_periods(col("day")),
        expr("named_struct('grain', 'all', 'period_start', date(NULL))"),
    )
    per_campaign = (
        daily_sums(ledger, *AD_MEASURES)
        .select("*", inline(periods))
        .groupBy("grain", "period_start", "campaign_id")
        .agg(expr("min(day) AS first_day"), *sum_columns(*AD_MEASURES))
    )
    period_aggs = exprs(
        "min(first_day) AS first_day",
        "count(*) AS campaigns",
        "count_if(spent > 0) AS spending",
    )
    per_period = per_campaign.groupBy("grain", "period_start").agg(
        *period_aggs, *sum_columns(*AD_MEASURES)
    )
    money_columns = {name: col(name).cast(MONEY_TOTAL) for name in ("spent", "revenue")}
    return per_period.withColumns(
        {**money_columns, "cost_share": ratio("spent", "revenue")}
    ).selectExpr(
        "grain",
        "coalesce(period_start, first_day) AS period_start",
        "campaigns",
        "spending AS spending_campaigns",
        *AD_MEASURES,
        "cost_share",
    )


@entry_point
def ad_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up advertising totals across all campaigns by day, week and month, and overall."""
    return period_totals(read_table(spark, data_dir, AD_LEDGER))


def rolling_efficiency(ledger: DataFrame) -> DataFrame:
    """Sum spend and revenue per campaign and day over the trailing seven calendar days and the prior seven."""
    windows = {
        "7d": _trailing_window_sql(6, 0),
        "prior_7d": _trailing_window_sql(13, 7),
    }
    sum_exprs = [
        f"CAST(coalesce(sum({name}) {window}, 0) AS {MONEY_TOTAL}) AS {name}_{suffix}"
        for suffix, window in windows.items()
        for name in ("spent", "revenue")
    ]
    rolling_totals = daily_sums(ledger, "spent", "revenue").selectExpr(
        "campaign_id",
        "day",
        f"int(count(*) {windows['7d']}) AS active_days",
        *sum_exprs,
    )
    return rolling_totals.withColumns(
        {
            f"cost_share_{suffix}": ratio(f"spent_{suffix}", f"revenue_{suffix}")
            for suffix in windows
        }
    )


@entry_point
def campaign_rolling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's rolling seven-day spend and revenue with the prior seven days."""
    return rolling_efficiency(read_table(spark, data_dir, AD_LEDGER))


def _doubled_median_sql(sorted_array: str) -> str:
    return f"({sorted_array}[(size({sorted_array}) - 1) DIV 2] + {sorted_array}[size({sorted_array}) DIV 2])"


def spend_anomalies(
    ledger: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    mad_threshold: int = 5,
) -> DataFrame:
    """Find completed days whose spend is more than ``mad_threshold`` MADs from the trailing median.

    The median is scaled by 2 and the MAD (median absolute deviation) by 4 for an exact, division-free comparison.
    """
    baseline_sql = f"sort_array(collect_list(spent) {_trailing_window_sql(baseline_days, 1)}) AS baseline"
    deviations_sql = (
        "sort_array(transform(baseline, earlier -> abs(2 * earlier - median_x2)))"
    )
    daily_spend = (
        daily_sums(ledger, "spent")
        .selectExpr("*", baseline_sql)
        .filter(f"size(baseline) >= {min_days}")
    )
    completed_days = daily_spend.filter(col("day") < ledger.agg(F.max("day")).scalar())
    with_median = with_pushdown_barrier(
        completed_days, "median_x2", expr(_doubled_median_sql("baseline"))
    )
    with_deviations = with_median.withColumn("distances", expr(deviations_sql))
    with_mad = with_pushdown_barrier(
        with_deviations, "deviation_x4", expr(_doubled_median_sql("distances"))
    )
    return with_mad.filter(
        f"2 * abs(2 * spent - median_x2) > {mad_threshold} * deviation_x4"
    ).selectExpr(
        "campaign_id",
        "day",
        "spent",
        "double(median_x2) / 2 AS median_spent",
        "double(deviation_x4) / 4 AS typical_deviation",
        "if(2 * spent > median_x2, 'high', 'low') AS direction",
    )


@entry_point
def ad_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a campaign's spend is an outlier relative to its recent history."""
    return spend_anomalies(read_table(spark, data_dir, AD_LEDGER))


def abc_classes(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank campaigns by revenue and assign ABC classes by the cumulative share of higher-ranked campaigns."""
    totals = ledger.groupBy("campaign_id").agg(*sum_columns("revenue", "spent"))
    campaigns = checkpoint(
        totals.withColumn(
            "kopecks", expr("CAST(greatest(revenue, 0) * 100 AS decimal(25))")
        )
    )
    ranked = with_running_totals(
        campaigns,
        [],
        [desc("revenue"), "campaign_id"],
        {"revenue_rank": lit(1), "so_far": col("kopecks")},
    ).withColumn("overall", campaigns.agg(F.sum("kopecks")).scalar())
    abc_class_sql = f"""
        CASE WHEN (so_far - kopecks) * 100 < overall * {a_percent} THEN 'A'
             WHEN (so_far - kopecks) * 100 < overall * {b_percent} THEN 'B' ELSE 'C' END AS abc_class"""
    cumulative_share = ratio("so_far", "overall").alias("cumulative_share")
    return ranked.select(
        "campaign_id",
        "revenue",
        "spent",
        "revenue_rank",
        cumulative_share,
        expr(abc_class_sql),
    )


@entry_point
def campaign_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify campaigns as A, B or C for the top 80, next 15 and remaining 5 percent of revenue."""
    return abc_classes(read_table(spark, data_dir, AD_LEDGER))
