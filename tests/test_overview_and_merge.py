"""Tests for the account overview, the seller alias merge and the closing reports."""

from __future__ import annotations

from datetime import timedelta

from stallbook import schemas
from stallbook.plans.closing import (
    RUN_SUMMARY_MESSAGES,
    LOAD_MODES,
    run_closing_reports,
)
from stallbook.plans.seller_merge import (
    DISPLACED_POSITIONS,
    MERGED_ALIASES,
    seller_history_merge,
)
from stallbook.sinks.store import Store
from stallbook.sources.layout import PageLayout
from tests.support.builders import (
    DAY,
    timestamp_at,
    offer_html,
    make_response,
    write_tables,
)
from tests.support.compare import assert_rows


def make_search_response(response_id: int, *clicks: int | None, **overrides) -> dict:
    items = [
        {"nmId": 1, "text": "tea", "openCard": {"current": count}} for count in clicks
    ]
    return make_response(
        response_id, "search_texts", {"data": {"items": items}}, **overrides
    )


def test_seller_merge_resolves_alias_chain_to_latest_name_without_losing_rows(
    spark, tmp_path, store
):
    def make_position_row(
        seller: str, day_offset: int, position: int, category: str = "tea"
    ) -> tuple:
        return (
            1.0,
            10 * position,
            1.0,
            DAY + timedelta(days=day_offset),
            seller,
            category,
            position,
        )

    def make_merged_row(row: tuple, seller: str) -> tuple:
        return *row[:4], seller, *row[5:], row[4]

    alias_rows = [
        make_position_row("SHOP-1", 0, 1),
        make_position_row("SHOP", 1, 2),
        make_position_row("SHOP12", 1, 1),
    ]
    other_rows = [
        make_position_row("ALFA", 0, 2),
        make_position_row("ALFA2", 0, 3),
        make_position_row("BETA", 0, 4),
        make_position_row("BETA2", 1, 1, "mugs"),
    ]
    merged_df = seller_history_merge(
        spark,
        write_tables(tmp_path, position_history=alias_rows + other_rows),
        store.root,
    )
    assert_rows(
        merged_df,
        [
            *(make_merged_row(row, "SHOP") for row in alias_rows[::2]),
            *(make_merged_row(row, row[4]) for row in other_rows),
        ],
    )
    assert_rows(
        store[DISPLACED_POSITIONS].read(), [make_merged_row(alias_rows[1], "SHOP")]
    )
    assert_rows(store[MERGED_ALIASES].read(), [("SHOP-1", "SHOP"), ("SHOP12", "SHOP")])


def test_runs_spanning_days_and_batches_get_one_report_per_load_mode(
    spark, tmp_path, store
):
    valid_html = offer_html("A", "10", "9", "//shop.example/item/1")
    invalid_html = offer_html("B", "10", None)
    pages = [
        (1, timestamp_at(9), invalid_html),
        (2, timestamp_at(23), invalid_html),
        (1, timestamp_at(22), valid_html),
        (2, timestamp_at(9), valid_html),
    ]
    data_dir = write_tables(
        tmp_path,
        api_responses=[
            make_search_response(1, status=429, asked_skus=[1]),
            make_search_response(2, status=504, request_no=2, asked_skus=[5, 3, None]),
            make_search_response(3, 7, attempt=2, fetched_at=timestamp_at(22)),
            make_search_response(
                4, request_no=2, attempt=4, fetched_at=timestamp_at(22)
            ),
            make_search_response(5, run_id=2, attempt=4),
        ],
        offer_pages=[(page_id, 1, 7, *page) for page_id, page in enumerate(pages)],
    )
    expected = [("search", 1, 1, [2], [3, 5]), ("price_monitoring", 7, 1, [2], [])]
    reports_df = run_closing_reports(
        spark, data_dir, store.root, layout=PageLayout(product_link="/item/")
    )
    assert reports_df.dtypes[-2:] == [
        ("failed_units", "array<int>"),
        ("skipped_skus", "array<bigint>"),
    ]
    assert_rows(
        reports_df, [(mode, *report) for mode in LOAD_MODES for report in expected]
    )
    for mode_store in (Store(spark, f"{store.root}/{mode}") for mode in LOAD_MODES):
        assert_rows(
            mode_store[RUN_SUMMARY_MESSAGES].read(),
            [(7, "Price monitoring run 7: 1 good pages, 1 failed (2)")],
        )
        assert_rows(
            mode_store[schemas.OFFER_HISTORY].read().select("link"),
            [("https://shop.example/item/1",)] * 2,
        )
        assert_rows(mode_store[schemas.SEARCH_HISTORY].read().select("clicks"), [(7,)])
