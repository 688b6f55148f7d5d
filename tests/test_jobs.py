"""Tests for the output and rerun behaviour of jobs other than the five load jobs."""

from __future__ import annotations

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from stallbook import schemas
from stallbook.plans import ledger_upkeep, reconciliation, requests
from stallbook.plans.loads import ads_ledger_load, positions_load
from stallbook.sinks.quarantine import QUARANTINE
from tests.support.builders import (
    DAY,
    timestamp_at,
    make_df,
    poll,
    make_price_item,
    make_response,
    write_tables,
)
from tests.support.compare import assert_rows


def make_ledger_row(hours: float, views: int, day: date = DAY) -> dict:
    return {
        "day": day,
        "api_received_at": timestamp_at(hours, day),
        "campaign_id": 1,
        "views": views,
    }


def test_backfill_overwrites_only_affected_partitions(spark, tmp_path, store):
    two_day_polls = [poll(1, 10, 100), poll(2, 34, 7, day=DAY + timedelta(days=1))]
    ledger_upkeep.ad_increment_backfill(
        spark, write_tables(tmp_path / "a", api_responses=two_day_polls), store.root
    )
    first_day_dir = write_tables(
        tmp_path / "b", api_responses=[poll(1, 10, 100), poll(3, 9, 30)]
    )
    assert_rows(
        ledger_upkeep.ad_increment_backfill(spark, first_day_dir, store.root).select(
            "views"
        ),
        [(30,), (70,), (7,)],
    )


def test_late_poll_repair_splits_next_increment_and_is_idempotent(
    spark, tmp_path, store
):
    previous_day_row = make_ledger_row(8, 5, DAY - timedelta(days=1))
    data_dir = write_tables(
        tmp_path,
        ad_ledger=[previous_day_row, make_ledger_row(8, 10), make_ledger_row(12, 90)],
        api_responses=[poll(1, 10, 40), poll(2, 14, 130)],
    )
    changes_df = ledger_upkeep.ad_ledger_late_repair(spark, data_dir, store.root)
    assert_rows(
        changes_df.select("views", "action"),
        [(30, "inserted"), (60, "corrected"), (30, "appended")],
    )
    assert ledger_upkeep.ad_ledger_late_repair(spark, data_dir, store.root).isEmpty()
    ledger_df = store[schemas.AD_LEDGER].read().select("api_received_at", "views")
    assert_rows(
        ledger_df,
        [
            (timestamp_at(-16), 5),
            (timestamp_at(8), 10),
            (timestamp_at(10), 30),
            (timestamp_at(12), 60),
            (timestamp_at(14), 30),
        ],
    )


def test_rerun_on_changed_input_keeps_outbox_and_reconciliation_consistent(
    spark, tmp_path, store
):
    def make_page(response_id: int, *prices: int, **overrides) -> dict:
        items = [make_price_item("A", 1, 9, price) for price in prices]
        return make_response(
            response_id, "prices_before", {"items": items}, **overrides
        )

    retry_page = make_page(1, 100, 100, attempt=2)
    other_run_page = make_page(2, 7, run_id=2)
    late_page = make_page(3, 555)
    reconciliation.price_reconciliation(
        spark,
        write_tables(tmp_path, api_responses=[retry_page, other_run_page]),
        store.root,
    )
    changed_dir = write_tables(
        tmp_path / "changed", api_responses=[retry_page, late_page]
    )
    assert_rows(
        reconciliation.price_reconciliation(spark, changed_dir, store.root).select(
            "price"
        ),
        [(555,)],
    )
    outbox_df = store[reconciliation.PRICE_OUTBOX].read()
    prices_df = outbox_df.selectExpr(
        "run_id", "get_json_object(payload, '$.prices[0].price')"
    )
    assert_rows(prices_df, [(1, "555.00"), (2, "7.00")])


@pytest.mark.parametrize(
    "job", [reconciliation.price_update_outbox, reconciliation.price_reconciliation]
)
def test_new_run_does_not_read_existing_outbox_files_and_is_idempotent(
    spark, tmp_path, store, job
):
    def run_job(run_id: int) -> None:
        page = make_response(
            run_id,
            "prices_before",
            {"items": [make_price_item("A", 1, 9, 10)]},
            run_id=run_id,
        )
        job(
            spark,
            write_tables(tmp_path / str(run_id), api_responses=[page]),
            store.root,
        )

    outbox = store[reconciliation.PRICE_OUTBOX]
    run_job(1)
    run_job(2)
    existing_files = {
        path: path.read_bytes()
        for folder in outbox.live_folders()
        for path in Path(folder).glob("*.json")
    }
    # Deliberately corrupt the existing files so that any attempt to read them fails.
    for path in existing_files:
        path.write_text("{cut off")
    run_job(3)
    for path, content in existing_files.items():
        path.write_bytes(content)
    run_job(3)
    run_job(1)
    assert len(existing_files) >= 2
    assert_rows(outbox.read().select("run_id"), [(1,), (2,), (3,)])


def test_outbox_passes_through_anomalous_prices_and_quarantines_nulls(
    spark, tmp_path, store
):
    page = make_response(
        1,
        "prices_before",
        {"items": [make_price_item("A", 1, 90, 0), make_price_item("B", 2, None, 5)]},
    )
    outbox_df = reconciliation.price_update_outbox(
        spark, write_tables(tmp_path, api_responses=[page]), store.root
    )
    payload = '{"prices":[{"min_price":"90.00","price":"0.00","offer_id":"A","product_id":1}]}'
    assert_rows(outbox_df.select("payload"), [(payload,)])
    assert_rows(
        store[QUARANTINE].read(), [("price_update_outbox", 1, 2, "null_value", DAY)]
    )


@pytest.mark.parametrize(
    "sizes", [[], [1], [50], [26, 25], [34, 34, 33], [41, 41, 41, 41, 37]], ids=sum
)
def test_batches_are_balanced(spark, sizes):
    skus_df = make_df(
        spark,
        "sku_number bigint, sku string",
        [(sku, str(sku)) for sku in range(sum(sizes))],
    )
    batches = [
        batch.skus
        for batch in sorted(requests.build_balanced_batches(skus_df).collect())
    ]
    assert list(map(len, batches)) == sizes
    assert sum(batches, []) == list(range(sum(sizes)))


def test_search_plan_respects_run_day_and_max_size_and_quarantines_invalid_skus(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path,
        sku_catalog=[{"sku": sku} for sku in ("7", "007", "7", " 3", "x", None)],
    )
    plan_df = requests.search_request_plan(
        spark, data_dir, store.root, run_day=date(2024, 3, 1), max_size=2
    )
    assert_rows(plan_df.select("batch_no", "skus"), [(1, [3, 7]), (2, [7])])
    assert plan_df.first().body.startswith(
        '{"currentPeriod":{"start":"2024-02-29","end":"2024-03-01"}'
    )
    assert_rows(
        store[requests.QUARANTINED_SKUS].read(),
        [("x", "bad_sku"), (None, "missing_sku")],
    )
