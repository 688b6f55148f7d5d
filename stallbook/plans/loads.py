"""The five loads from raw captures into keyed daily tables.

Each is defined once as a ``LoadSpec`` and runs unchanged as a single batch, a day-by-day backfill, or a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.catalog import entry_point
from stallbook.functions.clock import BUSINESS_UTC_OFFSET
from stallbook.operators.validation import filter_valid
from stallbook.plans.run_reports import (
    list_failed_batches,
    report_offer_runs,
    report_search_runs,
)
from stallbook.runtime import cached, run_concurrently, ensure_parallelism
from stallbook.schemas import Table
from stallbook.sinks import quarantine
from stallbook.sinks.ledger import append_increments
from stallbook.sinks.store import Store, StoredTable
from stallbook.sources.ad_stats import read_ad_snapshots
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.sources.offer_pages import read_offers
from stallbook.sources.position_pages import ROW_ORDER, read_positions
from stallbook.sources.responses import filter_by_endpoints
from stallbook.sources.search_items import read_search_items
from stallbook.sources.tables import check_schemas, has_table, read_table
from stallbook.sources.workbooks import read_ratings

ReportWriter = Callable[[Store, DataFrame], None]


def filter_by_fetch_day(
    captures: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter by business day using a ``fetched_at`` range, so the predicate is pushed down to the scan."""

    def day_start_sql(day: date) -> str:
        return f"TIMESTAMP_NTZ '{datetime.combine(day, time()) - BUSINESS_UTC_OFFSET}'"

    if first_day:
        captures = captures.filter(f"fetched_at >= {day_start_sql(first_day)}")
    if last_day:
        captures = captures.filter(
            f"fetched_at < {day_start_sql(last_day + timedelta(days=1))}"
        )
    return captures


@dataclass(frozen=True)
class LoadSpec:
    """Specification for loading one type of capture into its target table.

    ``read`` takes the captures, the ``lookups`` and, for pages, their ``layout``, and returns parsed readings.
    ``merge`` commits the valid ones to the table, and also receives their ``days`` during a backfill. Upserted
    tables store each row's lineage, so captures may arrive out of order. ``reports`` write the run reports
    for operators.
    """

    captures: Table
    history: Table
    read: Callable[..., DataFrame]
    merge: Callable[..., None]
    rejects: quarantine.RejectSource
    endpoint: str | None = None
    lookups: tuple[Table, ...] = ()
    layout: PageLayout | None = None
    reports: tuple[ReportWriter, ...] = ()

    @property
    def target(self) -> Table:
        return self.history.written

    def with_layout(self, layout: PageLayout) -> LoadSpec:
        """Return a copy with the given page layout, or this spec unchanged if it does not parse pages."""
        return replace(self, layout=layout) if self.layout else self

    def inputs(self, spark: SparkSession, data_dir: str) -> list[Table]:
        history = [self.history] if has_table(spark, data_dir, self.history) else []
        return [self.captures, *self.lookups, *history]

    def check(self, spark: SparkSession, data_dir: str) -> None:
        check_schemas(spark, data_dir, *self.inputs(spark, data_dir))

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        captures = read_table(spark, data_dir, self.captures)
        return (
            filter_by_endpoints(captures, self.endpoint) if self.endpoint else captures
        )

    def readings(self, captures: DataFrame, data_dir: str) -> DataFrame:
        """Parse a batch or micro-batch of captures into readings, using lookup tables from ``data_dir``."""
        lookups = [
            read_table(captures.sparkSession, data_dir, table) for table in self.lookups
        ]
        return self.read(
            ensure_parallelism(captures), *lookups, *filter(None, [self.layout])
        )

    def all_readings(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.readings(self.scan(spark, data_dir), data_dir)

    def seed(self, store: Store, data_dir: str) -> None:
        """Initialize a missing target table from the history in ``data_dir``. With no history, it starts empty."""
        if not store[self.target].exists() and has_table(
            store.spark, data_dir, self.history
        ):
            store[self.target].seed(read_table(store.spark, data_dir, self.history))

    def commit(self, store: Store, readings: DataFrame, data_dir: str) -> None:
        """Merge, quarantine and report on cached readings. This operation is idempotent."""
        # Quarantine first to populate the cache, so the concurrent writes below don't each re-parse the captures.
        seed = partial(self.seed, store, data_dir)
        run_concurrently(
            store.spark, partial(self.rejects.quarantine, store, readings), seed
        )
        reports = [partial(report, store, readings) for report in self.reports]
        run_concurrently(
            store.spark,
            partial(self.merge, store[self.target], filter_valid(readings)),
            *reports,
        )

    def result(self, store: Store) -> DataFrame:
        return store[self.history].read()

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Load the captures, optionally limited to a date range, then read back and return the full table."""
        self.check(spark, data_dir)
        store = Store(spark, output_dir)
        captures = filter_by_fetch_day(self.scan(spark, data_dir), first_day, last_day)
        with cached(self.readings(captures, data_dir)) as readings:
            self.commit(store, readings, data_dir)
        return self.result(store)


ADS = LoadSpec(
    captures=schemas.API_RESPONSES,
    endpoint="ad_stats",
    history=schemas.AD_LEDGER,
    read=read_ad_snapshots,
    merge=append_increments,
    rejects=quarantine.AD_SNAPSHOTS,
)
SEARCH = LoadSpec(
    captures=schemas.API_RESPONSES,
    endpoint="search_texts",
    history=schemas.SEARCH_HISTORY,
    read=read_search_items,
    merge=StoredTable.upsert,
    rejects=quarantine.SEARCH_ITEMS,
    reports=(report_search_runs,),
)
RATINGS = LoadSpec(
    captures=schemas.RATING_WORKBOOKS,
    history=schemas.RATING_HISTORY,
    read=read_ratings,
    merge=StoredTable.upsert,
    rejects=quarantine.WORKBOOK_ROWS,
)
POSITIONS = LoadSpec(
    captures=schemas.POSITION_PAGES,
    lookups=(schemas.SELLER_ALIASES, schemas.CATEGORY_TREE),
    layout=DEFAULT_LAYOUT,
    history=schemas.POSITION_HISTORY,
    read=read_positions,
    merge=partial(StoredTable.append_new, order=ROW_ORDER),
    rejects=quarantine.POSITION_ROWS,
)
OFFERS = LoadSpec(
    captures=schemas.OFFER_PAGES,
    layout=DEFAULT_LAYOUT,
    history=schemas.OFFER_HISTORY,
    read=read_offers,
    merge=StoredTable.upsert,
    rejects=quarantine.OFFER_ROWS,
    reports=(report_offer_runs,),
)

LOADS = {
    "ads": ADS,
    "search": SEARCH,
    "ratings": RATINGS,
    "positions": POSITIONS,
    "offers": OFFERS,
}


@entry_point
def ads_ledger_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Append polled campaign counters to the ledger as increments. Replayed snapshots are deduplicated."""
    return ADS.run(spark, data_dir, output_dir, first_day, last_day)


@entry_point
def search_metrics_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert search reports into the daily metrics per SKU and phrase, and list the failed SKU batches."""
    load = replace(SEARCH, reports=(*SEARCH.reports, list_failed_batches))
    return load.run(spark, data_dir, output_dir, first_day, last_day)


@entry_point
def ratings_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert rating workbooks into the daily rating and review count per SKU."""
    return RATINGS.run(spark, data_dir, output_dir, first_day, last_day)


@entry_point
def positions_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Append competitor rankings for the listed categories, keeping the first row per seller, day and category."""
    return POSITIONS.with_layout(layout).run(
        spark, data_dir, output_dir, first_day, last_day
    )


@entry_point
def price_monitoring_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Upsert offer pages into the daily prices and co-financing, and count each run's failed pages."""
    return OFFERS.with_layout(layout).run(
        spark, data_dir, output_dir, first_day, last_day
    )
