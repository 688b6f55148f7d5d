"""Ad ledger maintenance: backfill, late-arriving data repair and dashboard refresh."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.catalog import entry_point
from stallbook.operators.increments import (
    SERIES_KEY,
    filter_to_snapshot_range,
    compute_backfill_changes,
    to_increments,
    find_new_snapshots,
)
from stallbook.operators.validation import filter_valid
from stallbook.plans.loads import ADS
from stallbook.reports.ad_totals import day_totals
from stallbook.runtime import cached, run_concurrently, checkpoint
from stallbook.schemas import AD_LEDGER, AD_MEASURES, Table
from stallbook.sinks.store import Store, collect_distinct_days
from stallbook.sources.ad_stats import load_ad_snapshots
from stallbook.sources.tables import check_schemas

AD_DASHBOARD = Table(
    "ad_dashboard",
    "day date, campaign_id bigint, polls bigint, corrections bigint, views bigint, clicks bigint, "
    "spent decimal(28,2), baskets bigint, orders bigint, revenue decimal(28,2), click_rate double, "
    "cost_per_click double, cost_per_order double, cost_share double",
    key=("day", "campaign_id"),
    partition="day",
)


@entry_point
def ad_increment_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger from the snapshots alone, overwriting the day partitions they cover."""
    check_schemas(spark, data_dir, ADS.captures)
    ledger = Store(spark, output_dir)[AD_LEDGER]
    ledger.replace_days(to_increments(load_ad_snapshots(spark, data_dir)))
    return ledger.read()


@entry_point
def ad_ledger_late_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving snapshots into the ledger in event-time order, and return the inserted or updated rows.

    The regular load diffs a late snapshot against more recent totals, which produces a large
    negative increment. This job splits the increment of the next stored snapshot instead.
    """
    ADS.check(spark, data_dir)
    store = Store(spark, output_dir)
    snapshots, _ = run_concurrently(
        spark,
        lambda: checkpoint(load_ad_snapshots(spark, data_dir)),
        lambda: ADS.seed(store, data_dir),
    )
    ledger = store[AD_LEDGER]
    new_snapshots = checkpoint(
        find_new_snapshots(
            snapshots, filter_to_snapshot_range(ledger.read(), snapshots)
        )
    )
    days = collect_distinct_days(new_snapshots)
    stored = ledger.read(days)
    changes = checkpoint(compute_backfill_changes(stored, new_snapshots))
    unchanged = stored.join(changes, list(AD_LEDGER.key), "left_anti")
    ledger.replace_days(unchanged.unionByName(changes.drop("action")), days)
    return changes


@entry_point
def ad_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new snapshots, update the stored daily totals, and return the campaign days with new snapshots.

    Stale rows are detected by comparing the dashboard with the ledger for the snapshots' days, not by
    tracking appended rows. If a run is interrupted between its two writes, the next run completes the refresh.
    """
    ADS.check(spark, data_dir)
    store = Store(spark, output_dir)
    ledger = store[AD_LEDGER]
    dashboard = store[AD_DASHBOARD]
    with cached(ADS.all_readings(spark, data_dir)) as readings:
        days, _ = run_concurrently(
            spark,
            lambda: collect_distinct_days(filter_valid(readings)),
            lambda: ADS.seed(store, data_dir),
        )
        writes = [partial(ADS.commit, store, readings, data_dir)]
        if not dashboard.exists():
            writes.append(partial(dashboard.replace, day_totals(ledger.read())))
        run_concurrently(spark, *writes)
    previous = dashboard.read(days).selectExpr(
        *SERIES_KEY, "polls AS shown_polls", "spent AS shown_spent"
    )
    joined = day_totals(ledger.read(days)).join(previous, SERIES_KEY, "left")
    current = checkpoint(
        joined.withColumn("new_polls", expr("polls - coalesce(shown_polls, 0)"))
    )
    updated = current.filter("new_polls > 0")
    dashboard.replace_days(
        current.filter(col("day").isin(collect_distinct_days(updated)))
    )
    spent_added = (
        "CAST(spent - coalesce(shown_spent, 0) AS decimal(28,2)) AS spent_added"
    )
    return updated.selectExpr(
        *SERIES_KEY, "polls", "new_polls", *AD_MEASURES, spent_added, "cost_share"
    )
