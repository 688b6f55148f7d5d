"""Convert between polled snapshots of cumulative counters and a ledger of increments.

Counters reset daily, so all windows are partitioned by day and campaign. The ledger's key allows one row per
campaign per second, which bounds the partition size even when the ledger is skewed towards one campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stallbook.functions.measures import exprs
from stallbook.schemas import AD_LEDGER, AD_MEASURES

SERIES_KEY = ["day", "campaign_id"]
POLL_ORDER_WINDOW = "OVER (PARTITION BY day, campaign_id ORDER BY api_received_at)"

_LEDGER_KEY = list(AD_LEDGER.key)


def _transform_measures(df: DataFrame, sql_template: str) -> DataFrame:
    """Replace each measure with ``sql_template``, substituting its name and ledger type for {name} and {type}."""
    return df.withColumns(
        {
            name: expr(sql_template.format(name=name, type=AD_LEDGER.types[name]))
            for name in AD_MEASURES
        }
    )


def to_increments(snapshots: DataFrame) -> DataFrame:
    """Compute each counter's delta from the previous poll.

    Zero and negative increments are kept because totals can be corrected upstream.
    """
    return _transform_measures(
        snapshots,
        f"CAST({{name}} - lag({{name}}, 1, 0) {POLL_ORDER_WINDOW} AS {{type}})",
    )


def to_running_totals(ledger: DataFrame) -> DataFrame:
    """Reconstruct the cumulative counters at each poll from the stored increments, treating nulls as 0."""
    return _transform_measures(
        ledger, f"sum(coalesce({{name}}, 0)) {POLL_ORDER_WINDOW}"
    )


def filter_to_snapshot_range(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter the ledger to rows that could share a key with ``snapshots``. Triggers an action on ``snapshots``.

    The key doesn't include the day, so a match may be stored under any day. The timestamp range is pushed
    down to the scan, where file statistics allow nearly all data to be skipped.
    """
    min_ts, max_ts = snapshots.selectExpr(
        "string(min(api_received_at))", "string(max(api_received_at))"
    ).first()
    if min_ts is None:
        return ledger.limit(0)
    return ledger.filter(
        f"api_received_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
    )


def find_new_snapshots(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    return snapshots.join(ledger.select(*_LEDGER_KEY), _LEDGER_KEY, "left_anti")


def compute_new_increments(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the increments to append to ``ledger`` for new snapshots.

    For each campaign and day, the first snapshot is diffed against the stored total. Appending that increment
    makes the total equal the snapshot, so each later snapshot is diffed against the previous one.
    """
    stored_totals = ledger.groupBy(*SERIES_KEY).agg(
        *exprs(*(f"sum({name}) AS stored_{name}" for name in AD_MEASURES))
    )
    increment_sql = f"CAST({{name}} - coalesce(lag({{name}}) {POLL_ORDER_WINDOW}, stored_{{name}}, 0) AS {{type}})"
    return _transform_measures(
        snapshots.join(stored_totals, SERIES_KEY, "left"), increment_sql
    ).selectExpr(*AD_LEDGER.columns)


def compute_backfill_changes(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the ledger rows added or changed by merging new snapshots in timestamp order.

    ``action`` is 'inserted' for a new row before a stored row, 'appended' for one after the last, and
    'corrected' for a stored row whose increment is adjusted to preserve the running totals at stored timestamps.
    """
    affected = ledger.join(snapshots.select(*SERIES_KEY), SERIES_KEY, "left_semi")
    stored_fields = ", ".join(f"coalesce({name}, 0) AS {name}" for name in AD_MEASURES)
    counters = to_running_totals(
        affected.withColumn("stored", expr(f"struct({stored_fields})"))
    )
    merged = to_increments(counters.unionByName(snapshots, allowMissingColumns=True))
    last_stored_at = "max(if(stored IS NULL, NULL, api_received_at)) OVER (PARTITION BY day, campaign_id)"
    is_changed = " OR ".join(f"{name} <> stored.{name}" for name in AD_MEASURES)
    action_sql = f"""
        CASE WHEN stored IS NULL THEN if(api_received_at < {last_stored_at}, 'inserted', 'appended')
             WHEN {is_changed} THEN 'corrected' END"""
    return merged.selectExpr(*AD_LEDGER.columns, f"{action_sql} AS action").filter(
        "action IS NOT NULL"
    )


def reconcile_with_snapshots(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the ledger's running totals minus the snapshot counters, for each snapshot present in the ledger."""
    polled = snapshots.selectExpr(
        *_LEDGER_KEY, *(f"{name} AS polled_{name}" for name in AD_MEASURES)
    )
    excess_exprs = [
        f"CAST({name} - polled_{name} AS {AD_LEDGER.types[name].replace('(18,', '(28,')}) AS {name}_excess"
        for name in AD_MEASURES
    ]
    is_balanced = " AND ".join(f"{name} = polled_{name}" for name in AD_MEASURES)
    matched = to_running_totals(ledger).join(polled, _LEDGER_KEY)
    return matched.selectExpr(
        *_LEDGER_KEY, "day", *excess_exprs, f"{is_balanced} AS balanced"
    )
