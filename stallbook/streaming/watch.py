"""Entry point for running a streaming query on an input directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from stallbook.catalog import entry_point
from stallbook.schemas import API_RESPONSES
from stallbook.sinks.store import Store
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.sources.workbooks import read_workbook_folder
from stallbook.streaming.ad_deltas import WATERMARK_DELAY, start_ad_deltas
from stallbook.streaming.api_health import start_api_health
from stallbook.streaming.loads import STREAMS, start_load
from stallbook.streaming.price_alerts import start_price_alerts
from stallbook.streaming.runner import read_file_stream

_RESPONSE_MONITORS = {
    "api_health": start_api_health,
    "price_alerts": start_price_alerts,
}

STREAM_NAMES = [*STREAMS, "ad_deltas", *_RESPONSE_MONITORS]


@entry_point
def watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    stream: str,
    inbox: str,
    inbox_format: str = "parquet",
    every: str | None = None,
    max_files: int | None = None,
    lateness: str = WATERMARK_DELAY,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> None:
    """Run the named stream on capture files arriving in ``inbox``, resuming from its checkpoint."""
    store = Store(spark, output_dir)
    load_spec = STREAMS.get(stream)
    if inbox_format == "xlsx":
        captures_df = read_workbook_folder(
            spark, inbox, streaming=True, max_files=max_files
        )
    else:
        table = load_spec.captures if load_spec else API_RESPONSES
        captures_df = read_file_stream(
            spark, inbox, replace(table, file_format=inbox_format), max_files
        )
    if load_spec:
        query = start_load(
            load_spec.with_layout(layout), captures_df, store, data_dir, every
        )
    elif stream == "ad_deltas":
        query = start_ad_deltas(captures_df, store, every, lateness)
    else:
        query = _RESPONSE_MONITORS[stream](captures_df, store, every)
    query.awaitTermination()
