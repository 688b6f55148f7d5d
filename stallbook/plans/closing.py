"""End-of-run reports for search and price monitoring, in either backfill or streaming mode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit, when

from stallbook.catalog import entry_point
from stallbook.plans.catch_up import catch_up
from stallbook.plans.run_reports import OFFER_RUN_OUTCOMES, SEARCH_RUN_OUTCOMES
from stallbook.runtime import run_concurrently
from stallbook.schemas import Table
from stallbook.sinks.store import Store
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.streaming.loads import STREAMS, replay_load

RUN_SUMMARY_MESSAGES = Table(
    "closing_messages",
    "run_id bigint, message string",
    key=("run_id",),
    file_format="json",
)

_JOBS = ("search", "offers")


def _run_backfill(store: Store, data_dir: str, layout: PageLayout) -> None:
    """Backfill the first day, then resume from the saved progress to simulate crash recovery."""
    for max_days in (1, None):
        catch_up(
            store.spark,
            data_dir,
            store.root,
            jobs=_JOBS,
            max_days=max_days,
            layout=layout,
        )


def _run_streaming(store: Store, data_dir: str, layout: PageLayout) -> None:
    """Replay captures in arrival order, restarting the stream after each delivery."""
    loads = [STREAMS[job].with_layout(layout) for job in _JOBS]
    run_concurrently(
        store.spark,
        *(
            partial(replay_load, load, store, data_dir, *load.captures.key)
            for load in loads
        ),
    )


LOAD_MODES = {"catch_up": _run_backfill, "stream": _run_streaming}


def closing_messages(outcomes: DataFrame) -> DataFrame:
    """Build the summary message for each price monitoring run. A separate program sends the messages."""
    counts = format_string(
        "Price monitoring run %d: %d good pages, %d failed",
        "run_id",
        "ok_pages",
        "failed_count",
    )
    failed_pages = when(
        col("failed_count") > 0, format_string("(%s)", concat_ws(", ", "failed_pages"))
    )
    return outcomes.select(
        "run_id", concat_ws(" ", counts, failed_pages).alias("message")
    )


def read_run_reports(store: Store) -> DataFrame:
    """Read both jobs' run reports into a common schema. A unit is a SKU batch or a page."""
    search = (
        store[SEARCH_RUN_OUTCOMES]
        .read()
        .selectExpr(
            "'search' AS job",
            "run_id",
            "ok_batches AS ok_units",
            "failed_batches AS failed_units",
            "skipped_skus",
        )
    )
    monitoring = store[OFFER_RUN_OUTCOMES].read()
    return search.union(
        monitoring.selectExpr(
            "'price_monitoring'", "run_id", "ok_pages", "failed_pages", "array()"
        )
    )


@entry_point
def run_closing_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    modes: Sequence[str] = tuple(LOAD_MODES),
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load search reports and offer pages by day or as a stream, and report each run's failed batches or pages.

    Each mode writes its tables, reports and summary messages to a subdirectory named after it. A run that spans
    days or batches gets a single report computed from all its captures, so the modes produce the same results.
    """
    root = Store(spark, output_dir).root

    def load_and_report(mode: str) -> DataFrame:
        store = Store(spark, f"{root}/{mode}")
        LOAD_MODES[mode](store, data_dir, layout)
        store[RUN_SUMMARY_MESSAGES].replace(
            closing_messages(store[OFFER_RUN_OUTCOMES].read())
        )
        return read_run_reports(store).select(lit(mode).alias("load_mode"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(load_and_report, mode) for mode in set(modes))
        ),
    )
