"""Plan the next API requests and write them to output directories. A separate program sends them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from stallbook.catalog import entry_point
from stallbook.functions.numbers import sku_to_long
from stallbook.functions.payloads import ad_request_item, search_request_body
from stallbook.operators.ordering import with_row_number
from stallbook.runtime import run_concurrently, checkpoint
from stallbook.schemas import API_RESPONSES, SKU_CATALOG, Table
from stallbook.sinks.database import Database
from stallbook.sinks.store import Store
from stallbook.sources.ad_stats import active_campaigns
from stallbook.sources.responses import read_responses
from stallbook.sources.tables import check_schemas, read_table

# Maximum number of SKUs allowed in one search report request.
MAX_BATCH_SKUS = 50
# Fixed run date for dry runs, so that their requests can be compared across releases.
DRY_RUN_DAY = date(2025, 3, 17)

SEARCH_REQUESTS = Table(
    "search_requests",
    "batch_no bigint, sku_count int, skus array<bigint>, body string",
    file_format="json",
)
QUARANTINED_SKUS = Table("quarantined_skus", "sku string, reason string")
AD_REQUESTS = Table(
    "ad_requests",
    "response_id bigint, item_no int, run_id bigint, campaign_id bigint, day date, request_item string",
    file_format="json",
)


def build_balanced_batches(
    skus: DataFrame, max_size: int = MAX_BATCH_SKUS
) -> DataFrame:
    """Split SKUs into the fewest batches of near-equal size, ordered by ``sku_number`` and then the raw ``sku``.

    All batches except the last have the same size: 201 SKUs give 41, 41, 41, 41 and 37.
    """
    if max_size < 1:
        raise ValueError("A batch must have room for at least one SKU.")
    sku_count = max(skus.count(), 1)
    batch_size = -(sku_count // (sku_count // -max_size))
    numbered = with_row_number(skus, [], ["sku_number", "sku"], "place")
    batches = numbered.groupBy(expr(f"(place - 1) DIV {batch_size} + 1 AS batch_no"))
    return batches.agg(expr("sort_array(collect_list(sku_number)) AS skus"))


def plan_search_requests(
    store: Store, catalog: DataFrame, run_day: date, max_size: int
) -> DataFrame:
    """Write one request per batch of catalog SKUs, and quarantine missing or non-integer SKUs."""
    skus = checkpoint(
        catalog.select("sku")
        .distinct()
        .withColumn("sku_number", sku_to_long(col("sku")))
    )
    reason = "if(sku IS NULL, 'missing_sku', 'bad_sku') AS reason"
    rejects = skus.filter("sku_number IS NULL").selectExpr("sku", reason)

    def write_requests() -> DataFrame:
        batches = build_balanced_batches(
            skus.filter("sku_number IS NOT NULL"), max_size
        )
        body = search_request_body(col("skus"), lit(run_day))
        return store.publish(
            SEARCH_REQUESTS,
            batches.withColumns({"sku_count": size("skus"), "body": body}),
        )

    return run_concurrently(
        store.spark, write_requests, lambda: store[QUARANTINED_SKUS].replace(rejects)
    )[0]


@entry_point
def search_request_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_day: date,
    max_size: int = MAX_BATCH_SKUS,
    database: Database | None = None,
) -> DataFrame:
    """Split the SKU catalog into balanced batches and write each batch's search report request.

    If ``database`` is given, the catalog is read from it instead of ``data_dir``.
    """
    if database:
        catalog = database.read(spark, SKU_CATALOG, split_by="account_id")
    else:
        check_schemas(spark, data_dir, SKU_CATALOG)
        catalog = read_table(spark, data_dir, SKU_CATALOG)
    return plan_search_requests(Store(spark, output_dir), catalog, run_day, max_size)


@entry_point
def search_request_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the search request plan for a fixed day. Requests go to a scratch directory and are never sent."""
    return search_request_plan(spark, data_dir, run_day=DRY_RUN_DAY)


@entry_point
def ad_request_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a statistics request item for each active campaign in every valid campaign list response."""
    check_schemas(spark, data_dir, API_RESPONSES)
    campaigns = active_campaigns(
        read_responses(spark, data_dir, "campaign_list")
    ).distinct()
    request_items = campaigns.withColumn(
        "request_item", ad_request_item(col("campaign_id"), col("day"))
    )
    return Store(spark, output_dir).publish(AD_REQUESTS, request_items)
