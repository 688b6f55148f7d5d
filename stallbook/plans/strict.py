"""Strict page loads: truncate each page at its first invalid row, since later rows may be unreliable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.operators.keyed import first_per_key, last_per_key
from stallbook.operators.validation import filter_valid, mark_first_error
from stallbook.plans.loads import OFFERS, POSITIONS
from stallbook.runtime import checkpoint
from stallbook.schemas import OFFER_HISTORY, POSITION_HISTORY, Table
from stallbook.sinks.store import Store
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.sources.offer_pages import PRICE_ERRORS
from stallbook.sources.position_pages import ROW_ORDER

# lost_rows counts the invalid row and all later rows; lost_good_rows counts those a lenient load would keep.
_STOP_COLUMNS = "page_id bigint, stopped_at int, first_error string, lost_rows bigint, lost_good_rows bigint"
POSITION_PAGE_STOPS = Table("position_page_stops", _STOP_COLUMNS)
OFFER_PAGE_STOPS = Table("offer_page_stops", _STOP_COLUMNS)


def _truncate_at_first_error(
    store: Store,
    records: DataFrame,
    is_fatal: Column,
    history_table: Table,
    audit_table: Table,
) -> DataFrame:
    """Return the valid rows before each page's first fatal error and write dropped row counts to ``audit_table``."""
    rows = records.select(*history_table.columns, *ROW_ORDER, "error").distinct()
    flagged = checkpoint(mark_first_error(rows, "page_id", "row_no", is_fatal))
    audit_aggs = exprs(
        "min_by(error, row_no) AS first_error",
        "count(*) AS lost_rows",
        "count_if(error IS NULL) AS lost_good_rows",
    )
    store[audit_table].replace(
        flagged.filter("NOT reached").groupBy("page_id", "stopped_at").agg(*audit_aggs)
    )
    return filter_valid(flagged.filter("reached")).select(
        *history_table.columns, *ROW_ORDER
    )


@entry_point
def positions_until_first_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load the competitor rows before each page's first invalid row, keeping the first row per key."""
    records = (
        POSITIONS.with_layout(layout)
        .all_readings(spark, data_dir)
        .filter("category IS NOT NULL")
    )
    store = Store(spark, output_dir)
    valid_rows = _truncate_at_first_error(
        store, records, isnotnull("error"), POSITION_HISTORY, POSITION_PAGE_STOPS
    )
    return first_per_key(valid_rows, POSITION_HISTORY.key, ROW_ORDER).drop(*ROW_ORDER)


@entry_point
def offers_until_first_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load the offers before each page's first price error, keeping the last row per key."""
    records = OFFERS.with_layout(layout).all_readings(spark, data_dir)
    store = Store(spark, output_dir)
    valid_rows = _truncate_at_first_error(
        store,
        records,
        col("error").isin(*PRICE_ERRORS),
        OFFER_HISTORY,
        OFFER_PAGE_STOPS,
    )
    return last_per_key(valid_rows, OFFER_HISTORY.key, ROW_ORDER).drop(*ROW_ORDER)
