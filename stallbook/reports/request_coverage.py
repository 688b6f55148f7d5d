"""API request coverage reports: failed requests and missing response data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.functions.numbers import sku_to_long
from stallbook.operators.validation import filter_valid
from stallbook.runtime import checkpoint
from stallbook.schemas import SKU_CATALOG
from stallbook.sources.ad_stats import active_campaigns, read_ad_snapshots
from stallbook.sources.price_items import (
    PAGE_SIZE,
    deduplicate_pages,
    parse_price_pages,
)
from stallbook.sources.responses import (
    PRICE_ENDPOINTS,
    classify_responses,
    read_responses,
)
from stallbook.sources.search_items import read_search_items, report_day
from stallbook.sources.tables import read_table

# The search client skips a batch after this many failed attempts.
MAX_ATTEMPTS = 3


def failed_batches(
    classified_responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return search requests with no successful attempt. Reads ``classified_responses`` twice, so cache it."""
    batch_key = ["run_id", "request_no"]
    attempts = classified_responses.filter(f"attempt <= {max_attempts}").withColumn(
        "day", report_day()
    )
    successful_batches = (
        attempts.filter("outcome = 'usable'").select(*batch_key).distinct()
    )
    failures = attempts.filter("outcome <> 'usable'").join(
        successful_batches, batch_key, "left_anti"
    )
    return failures.groupBy(*batch_key).agg(
        *exprs(
            "max_by(day, (attempt, response_id)) AS day",
            "size(collect_set(attempt)) AS attempts",
            "max_by(status, (attempt, response_id)) AS last_status",
            "sort_array(array_compact(array_distinct(flatten(collect_set(asked_skus))))) AS skipped_skus",
        )
    )


@entry_point
def failed_search_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKU batches to retry because they returned no usable search report within three attempts."""
    responses = classify_responses(
        read_responses(spark, data_dir, "search_texts"), endpoints=["search_texts"]
    )
    return failed_batches(checkpoint(responses.drop("body", "document", "items")))


def sku_coverage(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each SKU's days with items, days with a usable report but no items, and days with no usable report."""
    sku_outcomes = records.selectExpr(
        "day",
        "outcome",
        "posexplode(concat(array(sku), coalesce(asked_skus, array()))) AS (place, sku)",
    )
    daily_status = sku_outcomes.groupBy("sku", "day").agg(
        *exprs(
            "bool_or(place = 0) AS loaded", "bool_or(outcome = 'usable') AS answered"
        )
    )
    catalog_skus = catalog.select(sku_to_long(col("sku")).alias("sku"))
    skus = daily_status.unionByName(catalog_skus, allowMissingColumns=True).filter(
        "sku IS NOT NULL"
    )
    return skus.groupBy("sku").agg(
        *exprs(
            "bool_or(day IS NULL) AS in_catalog",
            "count_if(loaded) AS loaded_days",
            "count_if(answered AND NOT loaded) AS empty_days",
            "count_if(NOT answered) AS failed_days",
            "max(if(loaded, day, NULL)) AS last_loaded_day",
        )
    )


@entry_point
def search_sku_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of days each SKU's search data was loaded, empty or missing due to failed requests."""
    records = read_search_items(read_responses(spark, data_dir, "search_texts"))
    return sku_coverage(records, read_table(spark, data_dir, SKU_CATALOG))


def poll_coverage(campaigns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the runs per day that listed each campaign as active and those that also returned its statistics."""
    requested = campaigns.select("run_id", "campaign_id", "day").distinct()
    received = (
        filter_valid(snapshots)
        .selectExpr("run_id", "campaign_id", "true AS answered")
        .distinct()
    )
    runs = requested.join(received, ["run_id", "campaign_id"], "left")
    return runs.groupBy("day", "campaign_id").agg(
        *exprs(
            "count(*) AS asked_runs",
            "count(answered) AS answered_runs",
            "count_if(answered IS NULL) AS missed_runs",
            "min(if(answered IS NULL, run_id, NULL)) AS first_missed_run",
        )
    )


@entry_point
def campaign_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many polls per day returned statistics for each active campaign."""
    return poll_coverage(
        active_campaigns(read_responses(spark, data_dir, "campaign_list")),
        read_ad_snapshots(read_responses(spark, data_dir, "ad_stats")),
    )


def snapshot_completeness(
    responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compare received and expected pages for each run's 'before' and 'after' snapshots, using page 1's total."""
    snapshot_key = ["run_id", "side"]
    with_item_counts = parse_price_pages(responses, item_type="boolean").withColumn(
        "items", array_size("items")
    )
    pages = checkpoint(deduplicate_pages(with_item_counts))
    usable_pages = pages.filter("outcome = 'usable'")
    expected_counts = usable_pages.filter("page_no = 1").selectExpr(
        *snapshot_key,
        "total",
        f"if(total < 1, 1, (total - 1) DIV {page_size} + 1) AS expected_pages",
    )
    # Add placeholder rows for both sides so that snapshots with no usable pages still appear.
    placeholders = pages.selectExpr(
        "run_id", "explode(array('before', 'after')) AS side"
    )
    rows = usable_pages.select(*snapshot_key, "page_no", "items").unionByName(
        placeholders, allowMissingColumns=True
    )
    snapshots = rows.join(expected_counts, snapshot_key, "left").groupBy(
        *snapshot_key, "total", "expected_pages"
    )
    return snapshots.agg(
        *exprs(
            "count(page_no) AS landed_pages",
            "coalesce(sum(items), 0) AS item_count",
            "expected_pages - count_if(page_no >= 1 AND page_no <= expected_pages) AS missing_pages",
        )
    ).selectExpr("*", "missing_pages <=> 0 AS complete")


@entry_point
def price_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each price snapshot contains all expected pages, based on the total in its first page."""
    return snapshot_completeness(read_responses(spark, data_dir, *PRICE_ENDPOINTS))
