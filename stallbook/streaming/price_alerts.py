"""Alert on prices changed by resubmission, as soon as both the 'before' and 'after' records have arrived.

Records are buffered in a table because a stream-stream join's watermark would drop late pages. Each batch
reads only its own and adjacent day partitions, so pages are matched however late they arrive.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from stallbook.catalog import entry_point
from stallbook.operators.keyed import filter_by_batch_values
from stallbook.operators.validation import filter_valid
from stallbook.runtime import cached, run_concurrently, ensure_parallelism
from stallbook.schemas import API_RESPONSES, Table
from stallbook.sinks.quarantine import STREAMED_PRICE_ITEMS
from stallbook.sinks.store import Store, collect_distinct_days
from stallbook.sources.price_items import explode_price_pages, parse_price_pages
from stallbook.sources.responses import PRICE_ENDPOINTS, filter_by_endpoints
from stallbook.sources.tables import read_table
from stallbook.streaming.runner import replay, start_query

PRICE_READINGS = Table(
    "price_readings",
    "run_id bigint, offer_id string, product_id bigint, min_price decimal(18,2), price decimal(18,2), "
    "side string, fetched_at timestamp_ntz, utc_day date",
    partition="utc_day",
)
PRICE_ALERTS = Table(
    "price_alerts",
    "run_id bigint, offer_id string, product_id bigint, min_price decimal(18,2), price decimal(18,2), "
    "min_price_after decimal(18,2), price_after decimal(18,2)",
)

_PRODUCT_KEY = ["run_id", "offer_id", "product_id"]


def price_changes(records: DataFrame) -> DataFrame:
    """Return 'before'/'after' record pairs, at most 24 hours apart, in which a price differs or is null."""
    after_exprs = (
        f"{name} AS {name}_after" for name in ("min_price", "price", "fetched_at")
    )
    after = records.filter("side = 'after'").selectExpr(*_PRODUCT_KEY, *after_exprs)
    pairs = records.filter("side = 'before'").join(after, _PRODUCT_KEY)
    changed = pairs.filter(
        "(min_price = min_price_after AND price = price_after) IS NOT TRUE"
    )
    return changed.filter(
        "abs(fetched_at_after - fetched_at) <= INTERVAL 24 HOURS"
    ).select(*PRICE_ALERTS.columns)


def _write_alerts(store: Store, items: DataFrame) -> None:
    """Match the batch against stored records from the same runs, and idempotently append new records and alerts."""
    with_day = items.dropna(subset=_PRODUCT_KEY).withColumn(
        "utc_day", to_date("fetched_at")
    )
    batch = with_day.select(*PRICE_READINGS.columns)
    buffer_table = store[PRICE_READINGS]
    alerts_table = store[PRICE_ALERTS]
    if days := collect_distinct_days(batch, "utc_day"):
        days_to_read = {
            day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
        }
        existing_records, existing_alerts = (
            filter_by_batch_values(df, batch, "run_id")
            for df in (buffer_table.read(days_to_read), alerts_table.read())
        )
        matching_records = existing_records.join(batch, _PRODUCT_KEY, "left_semi")
        changes = price_changes(matching_records.unionByName(batch).distinct())
        run_concurrently(
            store.spark,
            lambda: buffer_table.append_if_any(batch.subtract(existing_records), days),
            lambda: alerts_table.append_if_any(changes.subtract(existing_alerts)),
        )


def start_price_alerts(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each distinct alert once, even if later records repeat the same prices."""

    def process_batch(batch: DataFrame) -> None:
        with cached(
            explode_price_pages(parse_price_pages(ensure_parallelism(batch)))
        ) as records:
            STREAMED_PRICE_ITEMS.quarantine(store, records)
            _write_alerts(store, filter_valid(records))

    return start_query(responses, store, PRICE_ALERTS.name, process_batch, every)


@entry_point
def stream_price_change_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on every product whose 'before' and 'after' prices differ, as the pages arrive."""
    store = Store(spark, output_dir)
    responses = filter_by_endpoints(
        read_table(spark, data_dir, API_RESPONSES), *PRICE_ENDPOINTS
    )
    landing_dir = f"{store.root}/_inbox/{PRICE_ALERTS.name}"
    replay(
        responses,
        API_RESPONSES,
        "fetched_at",
        landing_dir,
        partial(start_price_alerts, store=store),
    )
    return store[PRICE_ALERTS].read()
