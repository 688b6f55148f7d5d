"""Resubmit unchanged prices to keep minimum prices active, and verify that no price changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.catalog import entry_point
from stallbook.functions.payloads import price_update_payload
from stallbook.operators.keyed import filter_by_batch_values
from stallbook.operators.validation import filter_valid
from stallbook.reports.prices import compare_snapshots, reconciliation_summary
from stallbook.runtime import cached, run_concurrently, checkpoint
from stallbook.schemas import API_RESPONSES, Table
from stallbook.sinks.quarantine import PRICE_ITEMS, PRICE_UPDATES, QUARANTINE
from stallbook.sinks.store import Store
from stallbook.sources.price_items import PRICE_FIELDS, load_price_items
from stallbook.sources.tables import check_schemas

PRICE_OUTBOX = Table(
    "price_outbox",
    "run_id bigint, page_no int, item_no int, offer_id string, product_id bigint, payload string",
    key=("run_id", "page_no", "item_no"),
    file_format="json",
)
# Registry of runs that may have requests in the outbox. Written first, so a crash can't leave a run unregistered.
OUTBOX_RUNS = Table("price_outbox_runs", "run_id bigint", key=("run_id",))
PRICE_COMPARISON = Table(
    "price_comparison",
    "run_id bigint, min_price decimal(18,2), price decimal(18,2), offer_id string, product_id bigint, "
    "min_price_after decimal(18,2), price_after decimal(18,2), offer_id_after string, "
    "equal_min_price boolean, equal_price boolean",
    file_format="csv",
)
PRICE_VERDICTS = Table(
    "price_verdicts",
    "run_id bigint, before_rows bigint, after_rows bigint, compared_rows bigint, "
    "min_price_mismatches bigint, price_mismatches bigint, all_equal boolean",
)


def build_update_requests(readings: DataFrame) -> DataFrame:
    """Build one request per valid 'before' item, with unchanged prices. Nulls can't be submitted and are flagged."""
    has_null = " OR ".join(f"{name} IS NULL" for name in PRICE_FIELDS)
    payload = price_update_payload(
        *map(col, ("min_price", "price", "offer_id", "product_id"))
    )
    before = filter_valid(readings).filter("side = 'before'")
    return before.withColumns(
        {"payload": payload, "error": expr(f"if({has_null}, 'null_value', NULL)")}
    )


def _register_runs(store: Store, readings: DataFrame) -> bool:
    """Add the runs in ``readings`` to the outbox registry, and return whether any was already registered.

    The first write skips the registry. The second initializes it from the runs in the outbox.
    """
    registry = store[OUTBOX_RUNS]
    outbox = store[PRICE_OUTBOX]
    runs = readings.select("run_id").distinct()
    if not registry.exists():
        if not outbox.exists():
            return False
        registry.replace(outbox.read().select("run_id").distinct())
    is_rerun = not filter_by_batch_values(registry.read(), runs, "run_id").isEmpty()
    registry.append_new(runs)
    return is_rerun


def _write_requests(
    store: Store, readings: DataFrame, on_rerun: Callable[[DataFrame], None]
) -> None:
    """Append requests for new runs without scanning existing ones. Reruns are written by ``on_rerun`` instead."""
    requests = build_update_requests(readings)
    outbox = store[PRICE_OUTBOX]
    rejects = PRICE_ITEMS.rejects(readings).union(PRICE_UPDATES.rejects(requests))
    write = on_rerun if _register_runs(store, readings) else outbox.append_if_any
    run_concurrently(
        store.spark,
        lambda: write(filter_valid(requests)),
        lambda: store[QUARANTINE].append_new(rejects),
    )


@entry_point
def price_update_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an update request for each listed product to the outbox, skipping existing requests."""
    check_schemas(spark, data_dir, API_RESPONSES)
    store = Store(spark, output_dir)
    with cached(
        load_price_items(spark, data_dir).filter("side = 'before'")
    ) as readings:
        _write_requests(store, readings, store[PRICE_OUTBOX].append_new)
    return store[PRICE_OUTBOX].read()


@entry_point
def price_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the update requests, the before/after comparison as CSV, and each run's reconciliation summary.

    Returns the comparison. Price mismatches are reported but do not fail the job. Existing requests
    for the input runs are overwritten, so the outbox stays consistent with the comparison.
    """
    check_schemas(spark, data_dir, API_RESPONSES)
    store = Store(spark, output_dir)
    readings = checkpoint(
        load_price_items(spark, data_dir).drop("account_id", "outcome")
    )
    outbox = store[PRICE_OUTBOX]

    def replace_runs(requests: DataFrame) -> None:
        other_run_requests = outbox.read().join(
            readings.select("run_id").distinct(), "run_id", "left_anti"
        )
        outbox.replace(
            other_run_requests.unionByName(requests.select(*PRICE_OUTBOX.columns))
        )

    def write_comparison() -> DataFrame:
        comparison = checkpoint(compare_snapshots(readings))
        store[PRICE_COMPARISON].replace(comparison)
        return comparison

    comparison, *_ = run_concurrently(
        spark,
        write_comparison,
        lambda: _write_requests(store, readings, replace_runs),
        lambda: store[PRICE_VERDICTS].replace(reconciliation_summary(readings)),
    )
    return comparison
