"""Failures, throttling and retries of marketplace requests, per account and hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from stallbook.catalog import entry_point
from stallbook.functions.clock import truncate_time
from stallbook.functions.measures import exprs
from stallbook.operators.keyed import find_rows_to_insert
from stallbook.schemas import API_RESPONSES, Table
from stallbook.sinks.store import Store, collect_distinct_days
from stallbook.sources.responses import IS_SUCCESS_STATUS
from stallbook.sources.tables import read_table
from stallbook.streaming.runner import replay, start_query

REQUEST_LOG = Table(
    "request_log",
    "response_id bigint, account_id bigint, endpoint string, attempt int, status int, "
    "hour_start timestamp_ntz, utc_day date",
    key=("response_id",),
    partition="utc_day",
)
HOURLY_REQUESTS = Table(
    "hourly_requests",
    "account_id bigint, endpoint string, hour_start timestamp_ntz, responses bigint, failures bigint, "
    "throttled bigint, timeouts bigint, retries bigint, utc_day date",
    key=("account_id", "endpoint", "hour_start"),
    partition="utc_day",
)


def hourly_counts(request_log: DataFrame) -> DataFrame:
    """Aggregate request counts by account, endpoint and hour. A request with no response counts as a timeout."""
    return request_log.groupBy(*HOURLY_REQUESTS.key, "utc_day").agg(
        *exprs(
            "count(*) AS responses",
            f"count_if(NOT {IS_SUCCESS_STATUS}) AS failures",
            "count_if(status = 429) AS throttled",
            "count_if(status = 504 OR status IS NULL) AS timeouts",
            "count_if(attempt > 1) AS retries",
        )
    )


def start_api_health(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that logs each response once and recomputes hourly counts for the affected days.

    A windowed aggregation would have to drop late rows or keep every response ID in state indefinitely.
    The log stores those IDs on disk instead, partitioned by day.
    """

    def process_batch(batch: DataFrame) -> None:
        log_table = store[REQUEST_LOG]
        days = collect_distinct_days(batch, "utc_day")
        if days:
            log_table.append_if_any(
                find_rows_to_insert(
                    log_table.read(days), batch, REQUEST_LOG.key, order=()
                ),
                days,
            )
            store[HOURLY_REQUESTS].replace_days(
                hourly_counts(log_table.read(days)), days
            )

    entries = responses.withColumns(
        {
            "hour_start": truncate_time(col("fetched_at"), "hour"),
            "utc_day": to_date("fetched_at"),
        }
    )
    return start_query(
        entries.select(*REQUEST_LOG.columns),
        store,
        HOURLY_REQUESTS.name,
        process_batch,
        every,
    )


@entry_point
def stream_api_error_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly request counts per account and endpoint. Late rows count towards their event-time hour."""
    store = Store(spark, output_dir)
    response_metadata = read_table(spark, data_dir, API_RESPONSES).drop(
        "body", "asked_skus"
    )
    landing_dir = f"{store.root}/_inbox/{HOURLY_REQUESTS.name}"
    replay(
        response_metadata,
        API_RESPONSES,
        "response_id",
        landing_dir,
        partial(start_api_health, store=store),
    )
    return store[HOURLY_REQUESTS].read().drop("utc_day")
