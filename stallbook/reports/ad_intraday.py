"""Intraday advertising reports built from poll-level increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.catalog import entry_point
from stallbook.functions.clock import microseconds_between
from stallbook.functions.measures import exprs, ratio
from stallbook.operators.increments import (
    POLL_ORDER_WINDOW,
    SERIES_KEY,
    reconcile_with_snapshots,
    filter_to_snapshot_range,
)
from stallbook.runtime import checkpoint
from stallbook.schemas import AD_LEDGER
from stallbook.sinks.store import collect_distinct_days
from stallbook.sources.ad_stats import load_ad_snapshots
from stallbook.sources.tables import read_table

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def _prorated_amount_sql(amount: str, cutoff: str) -> str:
    """Build SQL for the floored part of ``amount`` accrued by ``cutoff``, linearly from ``since`` to ``until``."""
    elapsed = f"({cutoff} - since)"
    floor_adjustment = f"if({amount} < 0, until - since - 1, 0)"
    bigint_sql = f"try_subtract(try_multiply({amount}, {elapsed}), {floor_adjustment}) DIV (until - since)"
    overflow_fallback_sql = f"(CAST({amount} AS decimal(20)) * {elapsed} - {floor_adjustment}) DIV (until - since)"
    return f"""
        CASE WHEN {cutoff} >= until THEN {amount} WHEN {cutoff} <= since THEN 0
             ELSE coalesce({bigint_sql}, {overflow_fallback_sql}) END"""


def hourly_series(ledger: DataFrame) -> DataFrame:
    """Resample to 24 rows per campaign and day, prorating each increment over the time since the previous poll.

    Running totals are floored to whole views and kopecks at each hour boundary, so hourly values sum exactly
    to the daily total. The totals are integers at every poll, so each increment can be prorated independently.
    """
    since_midnight = microseconds_between(col("day"), col("api_received_at"))
    polls = (
        ledger.withColumn("received", since_midnight)
        .repartition(*SERIES_KEY)
        .groupBy(
            *SERIES_KEY,
            expr(
                f"least(greatest(received, {_MICROS_PER_SECOND}), {24 * _MICROS_PER_HOUR}) AS until"
            ),
        )
        .agg(
            *exprs(
                "coalesce(sum(views), 0) AS views",
                "bigint(coalesce(sum(spent), 0) * 100) AS kopecks",
            )
        )
    )
    window = "OVER (PARTITION BY day, campaign_id ORDER BY until)"
    intervals = polls.selectExpr(
        "*",
        f"lag(until, 1, 0) {window} AS since",
        f"if(lead(until) {window} IS NULL, 23, (until - 1) DIV {_MICROS_PER_HOUR}) AS last_hour",
    )
    hours = intervals.selectExpr(
        "*", f"explode(sequence(since DIV {_MICROS_PER_HOUR}, last_hour)) AS hour"
    )
    start = f"hour * {_MICROS_PER_HOUR}"
    end = f"(hour + 1) * {_MICROS_PER_HOUR}"
    delta_aggs = (
        f"sum({_prorated_amount_sql(name, end)} - {_prorated_amount_sql(name, start)}) AS {name}"
        for name in ("views", "kopecks")
    )
    hourly_totals = hours.groupBy(*SERIES_KEY, "hour").agg(*exprs(*delta_aggs))
    return hourly_totals.selectExpr(
        *SERIES_KEY,
        "int(hour) AS hour_of_day",
        "views",
        "CAST(kopecks * 0.01 AS decimal(28,2)) AS spent",
    )


@entry_point
def ad_hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly views and spend per campaign, resampled from irregular polls."""
    return hourly_series(read_table(spark, data_dir, AD_LEDGER))


def spend_pacing(ledger: DataFrame) -> DataFrame:
    """Compare the day's cumulative spend at each poll with the same time on the previous day.

    Each poll is duplicated with a 24-hour offset, so a single running window replaces an as-of join.
    """
    timeline = ledger.selectExpr(
        "*", "explode(array(false, true)) AS is_echo"
    ).selectExpr(
        "is_echo",
        "campaign_id",
        "if(is_echo, date_add(day, 1), day) AS day",
        "if(is_echo, api_received_at + INTERVAL 24 HOURS, api_received_at) AS api_received_at",
        "if(is_echo, api_received_at, NULL) AS echo_of",
        "coalesce(spent, 0) AS spent",
    )
    running_totals = timeline.selectExpr(
        "is_echo",
        "api_received_at",
        "campaign_id",
        "day",
        f"sum(if(is_echo, NULL, spent)) {POLL_ORDER_WINDOW} AS spent_so_far",
        f"sum(if(is_echo, spent, NULL)) {POLL_ORDER_WINDOW} AS spent_day_before",
        f"max(echo_of) {POLL_ORDER_WINDOW} AS compared_at",
    )
    polls = running_totals.filter("NOT is_echo").drop("is_echo")
    return polls.withColumn("pace", ratio("spent_so_far", "spent_day_before"))


@entry_point
def ad_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's spend pacing relative to the same time on the previous day."""
    return spend_pacing(read_table(spark, data_dir, AD_LEDGER))


def _merge_intervals(intervals: DataFrame, scope: str) -> DataFrame:
    """Merge adjacent intervals with the same idle state within each campaign and ``scope``.

    ``preceded_at`` and ``resumed_at`` are populated when the adjacent interval is in the same scope.
    """
    window = "OVER (PARTITION BY campaign_id, scope ORDER BY first_at)"
    with_boundaries = intervals.selectExpr("*", f"{scope} AS scope").withColumns(
        {
            "preceded_at": expr(f"coalesce(preceded_at, lag(last_at) {window})"),
            "resumed_at": expr(f"coalesce(resumed_at, lead(first_at) {window})"),
            "starts": expr(
                f"preceded_at IS NOT NULL OR NOT idle <=> lag(idle) {window}"
            ),
        }
    )
    with_group_ids = with_boundaries.selectExpr(
        "*", f"sum(int(starts)) {window} AS stretch"
    )
    merged = with_group_ids.groupBy("campaign_id", "scope", "stretch", "idle").agg(
        *exprs(
            "min(first_at) AS first_at",
            "max(last_at) AS last_at",
            "sum(polls) AS polls",
            "min_by(preceded_at, first_at) AS preceded_at",
            "max_by(resumed_at, first_at) AS resumed_at",
        )
    )
    return merged.drop("scope", "stretch")


def idle_periods(ledger: DataFrame) -> DataFrame:
    """Find each campaign's maximal runs of consecutive polls with exactly 0 views, across days.

    To avoid processing a campaign's full history in one task, intervals are merged within each date first.
    Only the boundary intervals, at most two per date, are then merged across dates.
    """
    polls = ledger.selectExpr(
        "campaign_id",
        "views <=> 0 AS idle",
        "api_received_at AS first_at",
        "api_received_at AS last_at",
        "1L AS polls",
        "CAST(NULL AS timestamp_ntz) AS preceded_at",
        "CAST(NULL AS timestamp_ntz) AS resumed_at",
    )
    is_boundary = "preceded_at IS NULL OR resumed_at IS NULL"
    daily_intervals = _merge_intervals(polls, "to_date(first_at)").filter(
        f"idle OR {is_boundary}"
    )
    idle_intervals = _merge_intervals(
        daily_intervals, f"if({is_boundary}, NULL, first_at)"
    ).filter("idle")
    return idle_intervals.selectExpr(
        "campaign_id",
        "first_at AS first_idle_at",
        "last_at AS last_idle_at",
        "polls AS idle_polls",
        "preceded_at",
        "resumed_at",
    )


@entry_point
def ad_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a polled campaign had no views, such as after its budget ran out."""
    return idle_periods(read_table(spark, data_dir, AD_LEDGER))


@entry_point
def ad_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored running totals with the source snapshots to find missing or duplicate increments."""
    snapshots = checkpoint(load_ad_snapshots(spark, data_dir))
    ledger = read_table(spark, data_dir, AD_LEDGER)
    days = collect_distinct_days(filter_to_snapshot_range(ledger, snapshots))
    return reconcile_with_snapshots(ledger.filter(col("day").isin(days)), snapshots)
