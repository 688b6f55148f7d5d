"""Data quality checks on landed raw data, run before and across the loads."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.runtime import run_concurrently, checkpoint, ensure_parallelism
from stallbook.schemas import (
    API_RESPONSES,
    OFFER_PAGES,
    POSITION_PAGES,
    RATING_WORKBOOKS,
)
from stallbook.sinks import quarantine
from stallbook.sinks.store import Store
from stallbook.sources.ad_stats import read_ad_snapshots
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.sources.offer_pages import read_offers
from stallbook.sources.position_pages import extract_table_cells, parse_position_rows
from stallbook.sources.price_items import load_price_items
from stallbook.sources.responses import (
    PRICE_ENDPOINTS,
    classify_responses,
    read_response_files,
    read_responses,
    response_outcomes,
)
from stallbook.sources.search_items import read_search_items
from stallbook.sources.tables import check_schemas, read_raw_table, read_table
from stallbook.sources.workbooks import scan_workbooks

RESPONSE_FILES = replace(API_RESPONSES, name="response_files", file_format="json")


@entry_point
def response_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the responses as JSON Lines files, read them back, and classify each response as usable or not."""
    files = Store(spark, output_dir)[RESPONSE_FILES]
    files.replace(read_raw_table(spark, data_dir, API_RESPONSES))
    return response_outcomes(read_response_files(spark, *files.live_folders()))


def collect_rejects(
    spark: SparkSession, data_dir: str, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Union the rejected records from all readers. Each capture is parsed once, by the reader for its type."""

    def load_responses(*endpoints: str) -> DataFrame:
        return read_responses(spark, data_dir, *endpoints)

    def get_other_endpoint_rejects() -> DataFrame:
        has_reader = col("endpoint").isin("ad_stats", "search_texts", *PRICE_ENDPOINTS)
        other_responses = ensure_parallelism(
            read_table(spark, data_dir, API_RESPONSES).filter(~has_reader)
        )
        return quarantine.get_response_rejects(
            classify_responses(other_responses, endpoints=["campaign_list"])
        )

    def get_position_rejects() -> DataFrame:
        rows = extract_table_cells(
            read_raw_table(spark, data_dir, POSITION_PAGES), layout.ranking_row_classes
        )
        return quarantine.POSITION_ROWS.rejects(parse_position_rows(rows))

    def get_offer_rejects() -> DataFrame:
        return quarantine.OFFER_ROWS.rejects(
            read_offers(read_raw_table(spark, data_dir, OFFER_PAGES), layout)
        )

    readers = [
        get_other_endpoint_rejects,
        get_position_rejects,
        get_offer_rejects,
        lambda: quarantine.AD_SNAPSHOTS.rejects(
            read_ad_snapshots(load_responses("ad_stats"))
        ),
        lambda: quarantine.SEARCH_ITEMS.rejects(
            read_search_items(load_responses("search_texts"))
        ),
        lambda: quarantine.PRICE_ITEMS.rejects(load_price_items(spark, data_dir)),
        lambda: quarantine.WORKBOOK_ROWS.rejects(
            scan_workbooks(read_raw_table(spark, data_dir, RATING_WORKBOOKS))
        ),
    ]
    reject_dfs = run_concurrently(
        spark, *(lambda read=read: checkpoint(read()) for read in readers)
    )
    return reduce(DataFrame.union, reject_dfs)


def count_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejects by source, day and reason. A spike in one reason usually means a marketplace changed its format."""
    return rejects.groupBy("source", "fetch_day", "reason").agg(
        *exprs(
            "count(*) AS rejects",
            "count(DISTINCT capture_id) AS captures",
            "min(capture_id) AS first_capture_id",
        )
    )


@entry_point
def quarantine_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Quarantine all records that the readers reject, and count them by source, day and reason.

    Records that other jobs wrote to the same table, under their own rules or from other captures, are not counted.
    """
    check_schemas(
        spark, data_dir, API_RESPONSES, RATING_WORKBOOKS, POSITION_PAGES, OFFER_PAGES
    )
    table = Store(spark, output_dir)[quarantine.QUARANTINE]
    rejects = collect_rejects(spark, data_dir, layout)
    table.append_new(rejects)
    return count_rejects(
        table.read().join(rejects, list(quarantine.QUARANTINE.key), "left_semi")
    )
