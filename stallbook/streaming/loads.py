"""Streaming versions of the load jobs.

The target table serves as the state. Each micro-batch adds one commit proportional to the batch size,
writes are idempotent, and there is no watermark, so late data is never dropped.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.catalog import entry_point
from stallbook.plans.loads import ADS, OFFERS, POSITIONS, RATINGS, SEARCH, LoadSpec
from stallbook.runtime import cached
from stallbook.schemas import AD_LEDGER, RATING_HISTORY, Table
from stallbook.sinks.ledger import append_snapshots
from stallbook.sinks.store import Store, StoredTable
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.streaming.runner import replay, start_query

AD_INCREMENTS = replace(AD_LEDGER, name="ad_increments")
AD_SNAPSHOTS = replace(AD_LEDGER, name="ad_snapshots")
LATEST_RATINGS = Table(
    "latest_ratings",
    RATING_HISTORY.ddl,
    key=("sku",),
    provenance=RATING_HISTORY.provenance,
)

STREAMS = {
    "ads": ADS,
    "search": replace(SEARCH, merge=StoredTable.add_versions),
    "ratings": replace(RATINGS, merge=StoredTable.add_versions),
    "positions": POSITIONS,
    "offers": replace(OFFERS, merge=StoredTable.add_versions),
    "ad_snapshots": replace(ADS, history=AD_SNAPSHOTS, merge=append_snapshots),
    "latest_ratings": replace(
        RATINGS, history=LATEST_RATINGS, merge=StoredTable.add_versions
    ),
}


def start_load(
    load: LoadSpec,
    captures: DataFrame,
    store: Store,
    data_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start streaming raw records into a load's target table. Lookups and history are read from ``data_dir``."""

    def process_batch(batch: DataFrame) -> None:
        with cached(load.readings(batch, data_dir)) as records:
            load.commit(store, records, data_dir)

    return start_query(captures, store, load.history.name, process_batch, every)


def replay_load(load: LoadSpec, store: Store, data_dir: str, arrival: str) -> DataFrame:
    """Replay archived raw records into a load's target table in ``arrival`` order, and return the result."""
    start_stream = partial(start_load, load, store=store, data_dir=data_dir)
    landing_dir = f"{store.root}/_inbox/{load.history.name}"
    replay(
        load.scan(store.spark, data_dir),
        load.captures,
        arrival,
        landing_dir,
        start_stream,
    )
    return load.result(store)


@entry_point
def stream_ad_increments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new ledger of increments as polls arrive. Counters are recovered from its sums after a restart."""
    load = replace(STREAMS["ads"], history=AD_INCREMENTS)
    return replay_load(load, Store(spark, output_dir), data_dir, "fetched_at")


@entry_point
def stream_ad_replay_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cumulative campaign snapshots, emitting each once even if it is redelivered or late."""
    store = Store(spark, output_dir)
    return replay_load(STREAMS["ad_snapshots"], store, data_dir, "response_id")


@entry_point
def stream_search_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert search reports as they arrive. A late-arriving older report never overwrites a newer one."""
    return replay_load(
        STREAMS["search"], Store(spark, output_dir), data_dir, "response_id"
    )


@entry_point
def stream_price_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Update offer prices and each run's counts of successful and failed pages as pages arrive."""
    return replay_load(
        STREAMS["offers"].with_layout(layout),
        Store(spark, output_dir),
        data_dir,
        "page_id",
    )


@entry_point
def stream_positions_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Append competitor rows as ranking pages arrive, without updating existing rows."""
    return replay_load(
        STREAMS["positions"].with_layout(layout),
        Store(spark, output_dir),
        data_dir,
        "fetched_at",
    )


@entry_point
def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each SKU's latest rating, review count and source file ID as workbooks arrive."""
    load = STREAMS["latest_ratings"]
    store = Store(spark, output_dir)
    replay_load(load, store, data_dir, "file_id")
    return store[load.target].read().select(*LATEST_RATINGS.columns, "file_id")
