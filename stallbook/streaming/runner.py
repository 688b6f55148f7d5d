"""Start streaming queries and replay archived raw records through them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, percentile_approx, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stallbook.folders import Folder
from stallbook.runtime import scratch_scope, session_settings
from stallbook.schemas import Table
from stallbook.sinks.store import Store

Start = Callable[[DataFrame], StreamingQuery]

NUM_DELIVERIES = 3


def read_file_stream(
    spark: SparkSession, landing_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream raw files from ``landing_dir``, reading at most ``max_files`` per micro-batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.load(landing_dir, table.file_format, table.ddl, **options)


def start_query(
    df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing in the store under ``name``.

    Spark retries the last batch after a failure, so ``process_batch`` must be idempotent. With a trigger interval
    such as ``every='1 minute'`` the query keeps running; otherwise it stops after processing all available data.
    """

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(run_batch).trigger(**trigger)
    # No query here emits rows when only the watermark advances, so state eviction can wait for new data.
    with session_settings(
        df.sparkSession, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        return writer.start(checkpointLocation=f"{store.root}/_progress/{name}")


def split_deliveries(
    raw_df: DataFrame, table: Table, arrival: str, num_deliveries: int
) -> dict[str, DataFrame]:
    """Split raw records into roughly equal deliveries by consecutive ranges of the ``arrival`` column.

    Delivery names are deterministic for the same records and range boundaries.
    """
    quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries, count, checksum = raw_df.agg(
        percentile_approx(arrival, quantiles).cast("array<string>"),
        F.count("*"),
        bit_xor(xxhash64(*table.key)),
    ).first()
    splits, remaining = [], raw_df
    for boundary in boundaries or []:
        in_range = col(arrival) <= lit(boundary).cast(raw_df.schema[arrival].dataType)
        splits.append(remaining.filter(in_range))
        remaining = remaining.filter(~in_range)
    fingerprint = hashlib.sha256(
        repr((boundaries, count, checksum)).encode()
    ).hexdigest()[:16]
    return {
        f"{fingerprint}-{index}": split
        for index, split in enumerate([*splits, remaining], 1)
    }


def replay(
    raw_df: DataFrame, table: Table, arrival: str, landing_dir: str, start_stream: Start
) -> None:
    """Replay archived raw records by writing them to ``landing_dir`` in several deliveries, in ``arrival`` order.

    The query starts after each delivery and stops once it has caught up, so it resumes from its checkpoint
    every time. Marker files track completed deliveries, so a rerun doesn't write them again.
    """
    markers = Folder(raw_df.sparkSession, f"{landing_dir}.landed")
    for name, delivery in split_deliveries(
        raw_df, table, arrival, NUM_DELIVERIES
    ).items():
        if not markers.has(name):
            delivery.write.save(landing_dir, table.file_format, "append")
            markers.touch(name)
        start_stream(
            read_file_stream(raw_df.sparkSession, landing_dir, table)
        ).awaitTermination()
