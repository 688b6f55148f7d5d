"""Readers for campaign lists and campaign statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.catalog import entry_point
from stallbook.functions.clock import to_business_date, to_business_time, truncate_time
from stallbook.functions.json_values import (
    parse_iso_date,
    object_type,
    strict_cast,
    strict_cast_or_default,
)
from stallbook.operators.keyed import first_per_key
from stallbook.operators.validation import filter_valid
from stallbook.schemas import AD_LEDGER
from stallbook.sources.responses import (
    ITEM_ORDER,
    classify_responses,
    distinct_items,
    explode_items,
    parse_and_validate_items,
    filter_by_endpoints,
    read_responses,
)

# The status of a running campaign.
ACTIVE_STATUS = 9

# Maps ledger columns to JSON keys. The orders column is units ordered (shks), not the JSON key 'orders'.
SNAPSHOT_KEYS = {
    "views": "views",
    "clicks": "clicks",
    "campaign_id": "advertId",
    "spent": "sum",
    "baskets": "atbs",
    "orders": "shks",
    "revenue": "sum_price",
}


def active_campaigns(responses: DataFrame, status: int = ACTIVE_STATUS) -> DataFrame:
    """Return campaign list entries with the given status and a non-null id. Id 0 and duplicate ids are kept."""
    campaign_lists = classify_responses(
        filter_by_endpoints(responses, "campaign_list"),
        object_type("advertId", "status"),
        ["campaign_list"],
    )
    entries = explode_items(campaign_lists, "response_id", "run_id", "fetched_at")
    active_entries = entries.filter(
        f"{strict_cast('item.status', 'double')} = {status}"
    ).select(
        "response_id",
        "item_no",
        "run_id",
        expr(strict_cast("item.advertId", "bigint")).alias("campaign_id"),
        to_business_date(col("fetched_at")).alias("day"),
    )
    return active_entries.filter("campaign_id IS NOT NULL")


def read_ad_snapshots(responses: DataFrame) -> DataFrame:
    """Parse campaign statistics into snapshots of each campaign's day-to-date totals. Missing numbers default to 0."""
    polls = classify_responses(
        filter_by_endpoints(responses, "ad_stats"),
        object_type("dates", *SNAPSHOT_KEYS.values()),
        ["ad_stats"],
    ).withColumn(
        "api_received_at", truncate_time(to_business_time(col("fetched_at")), "second")
    )
    fields = {
        name: strict_cast_or_default(f"item.{key}", AD_LEDGER.types[name])
        for name, key in SNAPSHOT_KEYS.items()
    }
    checks = {
        "bad_day": "day IS NULL",
        "bad_number": " OR ".join(f"{name} IS NULL" for name in fields),
    }
    items = explode_items(
        polls, "response_id", "account_id", "run_id", "fetched_at", "api_received_at"
    )
    return parse_and_validate_items(
        items,
        {
            **fields,
            "day": parse_iso_date("try_variant_get(item.dates, '$[0]', 'string')"),
        },
        checks,
    )


def deduplicate_snapshots(
    snapshots: DataFrame, order: Sequence[str] = ITEM_ORDER
) -> DataFrame:
    """Return the first snapshot by ``order`` for each ledger key, with only the ledger's columns."""
    projected = snapshots.select(*AD_LEDGER.columns, *order)
    return first_per_key(projected, AD_LEDGER.key, order).drop(*order)


def load_ad_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid snapshots from the responses in ``data_dir``, deduplicated by ledger key."""
    return deduplicate_snapshots(
        filter_valid(read_ad_snapshots(read_responses(spark, data_dir, "ad_stats")))
    )


@entry_point
def ad_snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every polled campaign snapshot as a typed row, with an error reason for invalid rows."""
    snapshots = read_ad_snapshots(read_responses(spark, data_dir, "ad_stats"))
    return distinct_items(
        snapshots, "response_id", "item_no", *AD_LEDGER.columns, "error"
    )
