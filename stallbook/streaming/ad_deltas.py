"""Campaign increments as a streaming DataFrame, for write-only sinks such as a message queue.

Counters are kept in Spark's state store, so the cost of a micro-batch is independent of ledger size. The
trade-off is a watermark: older polls are quarantined as 'too_late' and handled by the late-data repair job.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stallbook.catalog import entry_point
from stallbook.functions.clock import to_utc_instant, to_utc_ntz
from stallbook.operators.increments import SERIES_KEY
from stallbook.operators.validation import filter_valid
from stallbook.runtime import cached, run_concurrently, session_settings
from stallbook.schemas import AD_LEDGER, AD_MEASURES, API_RESPONSES, Table
from stallbook.sinks.quarantine import AD_SNAPSHOTS, LATE_POLLS, QUARANTINE
from stallbook.sinks.store import Store
from stallbook.sources.ad_stats import read_ad_snapshots
from stallbook.sources.responses import ITEM_ORDER, filter_by_endpoints
from stallbook.sources.tables import read_table
from stallbook.streaming.runner import replay, start_query

AD_DELTAS = Table(
    "ad_deltas", AD_LEDGER.ddl, key=(*SERIES_KEY, "api_received_at"), partition="day"
)

# Default allowed lateness for a poll. Raw records are known to arrive up to 30 hours late.
WATERMARK_DELAY = "48 hours"

_MONEY_COLUMNS = ("spent", "revenue")
_DAY_IN_MILLISECONDS = 86_400_000


def ad_deltas(snapshots: DataFrame, lateness: str = WATERMARK_DELAY) -> DataFrame:
    """Subtract the campaign's running daily totals from each snapshot's counters, as the ledger load does.

    An out-of-order poll therefore also produces an increment, which the next poll offsets. A snapshot whose
    timestamp (to the second) is already in the state is emitted with null measures. State expires one day
    after the watermark passes its last poll.
    """

    # Nested so that it is serialised by value and executors don't need the package installed.
    def update_state(
        key: tuple[date, int], frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        timestamps, totals = state.get if state.exists else ([], [0] * len(AD_MEASURES))
        seen, deltas = set(timestamps), {}
        for received_ms, _, _, _, *counters in sorted(
            poll.tolist() for frame in frames for poll in frame["poll"]
        ):
            if received_ms in seen:
                deltas.setdefault(received_ms, None)
            else:
                seen.add(received_ms)
                deltas[received_ms], totals = [
                    curr - prev for curr, prev in zip(counters, totals)
                ], counters
        state.update((sorted(seen), totals))
        state.setTimeoutTimestamp(
            max(*seen, state.getCurrentWatermarkMs()) + _DAY_IN_MILLISECONDS
        )
        yield pd.DataFrame(
            [(*key, *poll) for poll in deltas.items()],
            columns=[*SERIES_KEY, "received", "gains"],
        )

    # Python serialisation overhead is per column and group, so pack each poll into one integer array that sorts
    # by arrival: event time (to the second), exact fetch time, response ID, item number, counters (money in kopecks).
    sort_keys = [
        unix_millis("event_time"),
        unix_micros(to_utc_instant(col("fetched_at"))),
        "response_id",
        "item_no",
    ]
    counters = [
        expr(f"bigint({name} * 100)") if name in _MONEY_COLUMNS else name
        for name in AD_MEASURES
    ]
    with_event_time = snapshots.withColumn(
        "event_time", to_utc_instant(col("api_received_at"))
    )
    poll = array(*sort_keys, *counters).alias("poll")
    polls = with_event_time.withWatermark("event_time", lateness).select(
        *SERIES_KEY, "event_time", poll
    )
    deltas = polls.groupBy(*SERIES_KEY).applyInPandasWithState(
        update_state,
        outputStructType="day date, campaign_id bigint, received bigint, gains array<bigint>",
        stateStructType="seconds array<bigint>, totals array<bigint>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    unpacked = {
        name: expr(
            f"CAST(gains[{index}] * 0.01 AS decimal(18,2))"
            if name in _MONEY_COLUMNS
            else f"gains[{index}]"
        )
        for index, name in enumerate(AD_MEASURES)
    }
    unpacked["api_received_at"] = to_utc_ntz(timestamp_millis("received"))
    return deltas.withColumns(unpacked).select(*AD_LEDGER.columns)


def start_ad_deltas(
    responses: DataFrame,
    store: Store,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Start a query that appends each snapshot as an increment, skips it as a duplicate, or quarantines it.

    Spark silently drops rows older than the watermark. To detect them, a copy of the parsed records bypasses
    the stateful operator; valid records with no matching output row arrived too late.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            batch.count()
            deltas = batch.where("response_id IS NULL")
            inputs = batch.where("response_id IS NOT NULL")
            late = (
                filter_valid(inputs)
                .join(deltas, list(AD_DELTAS.key), "left_anti")
                .withColumn("error", lit("too_late"))
            )
            run_concurrently(
                store.spark,
                lambda: store[AD_DELTAS].append_new(deltas.where("views IS NOT NULL")),
                lambda: store[QUARANTINE].append_new(
                    AD_SNAPSHOTS.rejects(inputs).union(LATE_POLLS.rejects(late))
                ),
            )

    records = read_ad_snapshots(responses)
    passthrough = records.select(*AD_DELTAS.key, *ITEM_ORDER, "error")
    combined = ad_deltas(filter_valid(records), lateness).unionByName(
        passthrough, allowMissingColumns=True
    )
    return start_query(combined, store, AD_DELTAS.name, process_batch, every)


@entry_point
def stream_ad_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrival: str = "fetched_at",
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Emit campaign increments from counters kept in Spark's state store, without reading a ledger."""
    store = Store(spark, output_dir)
    polls = filter_by_endpoints(read_table(spark, data_dir, API_RESPONSES), "ad_stats")
    # Spark fixes the state partition count on first start, and each partition commits files on every micro-batch.
    num_partitions = str(
        max(polls.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    )

    def start_stream(responses: DataFrame) -> StreamingQuery:
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return start_ad_deltas(responses, store, lateness=lateness)

    replay(
        polls,
        API_RESPONSES,
        arrival,
        f"{store.root}/_inbox/{AD_DELTAS.name}",
        start_stream,
    )
    return store[AD_DELTAS].read()
