"""Check each report against hand-computed results on small synthetic inputs with ties, nulls and edge cases."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from stallbook.catalog import get_entry_points
from tests.support.builders import (
    DAY,
    timestamp_at,
    poll,
    make_price_item,
    make_response,
    write_tables,
)
from tests.support.compare import assert_rows

ENTRY_POINTS = get_entry_points()
YESTERDAY = DAY - timedelta(days=1)


def march_date(day: int) -> date:
    """Return the date with 1 March 2025 as day 1. The 3rd, 10th and 17th are Mondays."""
    return date(2025, 3, 1) + timedelta(days=day - 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: ENTRY_POINTS[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_price_response(
    response_id: int, side: str, *items: tuple, total=None, **overrides
) -> dict:
    body = {"total": total, "items": [make_price_item(*item) for item in items]}
    return make_response(response_id, f"prices_{side}", body, **overrides)


def make_search_response(
    response_id: int, *items: tuple[int, str, dict], **overrides
) -> dict:
    records = [
        {"nmId": sku, "text": text} | {k: {"current": v} for k, v in metrics.items()}
        for sku, text, metrics in items
    ]
    return make_response(
        response_id, "search_texts", {"data": {"items": records}}, **overrides
    )


def campaigns(response_id: int, *campaign_ids: int, **overrides) -> dict:
    return make_response(
        response_id,
        "campaign_list",
        [{"advertId": campaign_id, "status": 9} for campaign_id in campaign_ids],
        **overrides,
    )


def make_ledger_row(day: int, hours: float = 9, campaign: int = 1, **metrics) -> dict:
    typed_metrics = {
        name: Decimal(value) if name in ("spent", "revenue") else value
        for name, value in metrics.items()
    }
    return {
        "day": march_date(day),
        "api_received_at": timestamp_at(hours, march_date(day)),
        "campaign_id": campaign,
        **typed_metrics,
    }


def make_search_row(sku: int, keyword: str, day: int, **metrics) -> dict:
    return {"sku": sku, "keyword": keyword, "day": march_date(day), **metrics}


def make_position_row(
    seller: str, day: int, position: int, revenue: int, category: str = "tea"
) -> tuple:
    return 1.0, revenue, 1.0, march_date(day), seller, category, position


def make_offer_row(
    day: int,
    seller_price: int,
    display_price: int,
    cofinancing: float = 0.0,
    sku: str = "A",
) -> tuple:
    return sku, seller_price, display_price, cofinancing, march_date(day), None


def test_ad_request_plan_preserves_id_zero_and_duplicate_positions(run):
    active_campaign = {"advertId": 0, "status": 9}
    body = [
        active_campaign,
        None,
        {"advertId": 5, "status": "9"},
        {"status": 9},
        active_campaign,
    ]
    plan_df = run(
        "ad_request_plan",
        api_responses=[
            make_response(1, "campaign_list", body, fetched_at=timestamp_at(21))
        ]
        * 2,
    )
    expected_json = '{"id":0,"dates":["2025-03-21","2025-03-21"]}'
    assert_rows(
        plan_df,
        [
            (1, 1, 1, 0, march_date(21), expected_json),
            (1, 5, 1, 0, march_date(21), expected_json),
        ],
    )


def test_price_page_coverage_uses_total_from_first_page_only(run):
    item = ("A", 1, 1, 1)
    pages = [
        make_price_response(1, "before", item, total=2001),
        make_price_response(2, "before", item, item, total=5, request_no=4),
    ]
    pages += [
        make_price_response(3, "after", total=0, run_id=2, status=204),
        make_price_response(4, "after", item, run_id=2, attempt=2),
    ]
    assert_rows(
        run("price_page_coverage", api_responses=pages),
        [
            (1, "before", 2001, 3, 2, 3, 2, False),
            (1, "after", None, None, 0, 0, None, False),
            (2, "before", None, None, 0, 0, None, False),
            (2, "after", 0, 1, 1, 0, 0, True),
        ],
    )


def test_price_snapshot_diff_reports_first_matching_change_type(run):
    before = [
        ("same", 1, None, 5),
        ("gone", 2, 1, 5),
        ("a", 3, 1, 5),
        ("a", 4, None, 5),
        ("a", 5, 1, 5),
    ]
    after = [
        ("same", 1, None, 5.0),
        ("A", 3, 1, 5),
        ("b", 4, 1, 7),
        ("a", 5, 1, 6),
        ("a", 5, 1, 6),
        ("new", 6, 1, 5),
    ]
    assert_rows(
        run(
            "price_snapshot_diff",
            api_responses=[
                make_price_response(1, "before", *before),
                make_price_response(2, "after", *after),
            ],
        ),
        [
            (1, 2, "removed", 1, 0, None, None),
            (1, 3, "renamed", 1, 1, 0, 0),
            (1, 4, "repriced", 1, 1, 2, None),
            (1, 5, "duplicated", 1, 2, None, None),
            (1, 6, "added", 0, 1, None, None),
        ],
    )


def test_reconciliation_verdict_fans_out_duplicate_keys_and_treats_null_prices_as_mismatches(
    run,
):
    before = make_price_response(
        1, "before", (None, None, None, 5), (None, None, 1, 5), ("gone", 2, 1, 5)
    )
    after = make_price_response(
        2, "after", (None, None, None, 5), (None, None, 1, 6), ("new", 3, 1, 5)
    )
    failed = make_price_response(3, "before", run_id=2, status=503)
    verdicts_df = run("reconciliation_verdict", api_responses=[before, after, failed])
    assert_rows(verdicts_df, [(1, 3, 3, 5, 4, 3, False), (2, 0, 0, 0, 0, 0, True)])


def test_min_price_breaches_use_latest_reading_only(run):
    old = make_price_response(
        1, "before", ("a", 1, 9, 5), ("b", 2, 1, 5), ("c", 3, 9, 5)
    )
    new = make_price_response(
        2,
        "after",
        ("a", 1, 9, 9),
        ("b", 2, 0, 5),
        ("c", 3, 9, None),
        ("d", 4, 9, 7),
        fetched_at=timestamp_at(10),
    )
    assert_rows(
        run("min_price_breaches", api_responses=[old, new]),
        [
            (2, 1, "b", timestamp_at(10), 0, 5, "no_minimum", None),
            (4, 1, "d", timestamp_at(10), 9, 7, "below_minimum", 2),
        ],
    )


def test_failed_search_batches_ignore_successful_fourth_attempt(run):
    attempts = [
        make_search_response(1, status=429, asked_skus=[7, None]),
        make_search_response(2, status=None, attempt=3, asked_skus=[7, 3]),
    ] * 2
    attempts += [
        make_search_response(3, attempt=4),
        make_search_response(4, status=504, request_no=2),
        make_search_response(5, request_no=2, attempt=2),
    ]
    assert_rows(
        run("failed_search_batches", api_responses=attempts),
        [(1, 1, YESTERDAY, 2, None, [3, 7])],
    )


def test_search_sku_coverage_ranks_loaded_over_empty_over_failed(run):
    responses = [
        make_search_response(1, (1, "tea", {}), asked_skus=[1, 2]),
        make_search_response(2, status=503, asked_skus=[1, 2, 3]),
    ]
    catalog = [{"sku": sku} for sku in (" 001", "4", "x")]
    assert_rows(
        run("search_sku_coverage", api_responses=responses, sku_catalog=catalog),
        [
            (1, True, 1, 0, 0, YESTERDAY),
            (2, False, 0, 1, 0, None),
            (3, False, 0, 0, 1, None),
            (4, True, 0, 0, 0, None),
        ],
    )


def test_campaign_poll_coverage_counts_runs_and_ignores_unrequested_campaigns(run):
    campaign_lists = [
        campaigns(1, 1, 1, 2),
        campaigns(2, 1, run_id=5),
        campaigns(3, 1, run_id=3),
    ]
    polls = [poll(4, 12, 10, day=YESTERDAY), poll(5, 12, 10, campaign=9)]
    coverage_df = run("campaign_poll_coverage", api_responses=campaign_lists + polls)
    assert_rows(coverage_df, [(DAY, 1, 3, 1, 2, 3), (DAY, 2, 1, 0, 1, 1)])


def test_stored_table_gaps_end_at_last_day_of_each_table(run):
    ratings = [
        (sku, 1, 5.0, march_date(day)) for sku, day in [("1", 1), ("1", 4), ("2", 6)]
    ]
    gaps_df = run(
        "stored_table_gaps",
        rating_history=ratings,
        ad_ledger=[make_ledger_row(1), make_ledger_row(2)],
    )
    expected = [
        (march_date(2), march_date(3), 2, False),
        (march_date(5), march_date(6), 2, True),
    ]
    assert_rows(gaps_df, [("rating_history", "1", *gap) for gap in expected])


def test_top_search_phrases_drop_last_of_31_tied_phrases(run):
    items = [
        (1, f"p{i:02d}", {"openToCart": 5, "avgPosition": 40 - i}) for i in range(31)
    ]
    items += [
        (2, "null", {"openToCart": None, "avgPosition": 0}),
        (2, "absent", {"avgPosition": None}),
    ]
    expected = [
        (1, YESTERDAY, f"p{i:02d}", 5.0, 40.0 - i, i + 1, 30 - i) for i in range(30)
    ]
    expected += [
        (2, YESTERDAY, "absent", 0.0, None, 1, 2),
        (2, YESTERDAY, "null", None, 0.0, 2, 1),
    ]
    assert_rows(
        run("top_search_phrases", api_responses=[make_search_response(1, *items)]),
        expected,
    )


def test_search_upsert_change_feed_distinguishes_null_from_zero(run):
    history = [
        (1, keyword, YESTERDAY, 0, 0.0, None, 0, 0, 0.0)
        for keyword in ("same", "moved", "untouched")
    ]
    items = [
        (1, "same", {"openCard": None}),
        (1, "moved", {"orders": 2}),
        (1, "Same", {}),
    ]
    feed_df = run(
        "search_upsert_change_feed",
        api_responses=[make_search_response(1, *items)],
        search_history=history,
    )
    changes_df = feed_df.select("keyword", "action", "changed_metrics")
    assert_rows(
        changes_df, [("moved", "update", ["clicks", "orders"]), ("Same", "insert", [])]
    )


def test_ad_period_rollup_nets_refund_within_month(run):
    ledger = [
        make_ledger_row(2, spent=5, revenue=20),
        make_ledger_row(3, spent=-5),
        make_ledger_row(3, campaign=2, spent=1),
    ]
    rollup_df = run("ad_period_rollup", ad_ledger=ledger)
    daily_totals = [(march_date(2), 1, 1, 5, 0.25), (march_date(3), 2, 1, -4, None)]
    assert_rows(
        rollup_df.select(
            "grain",
            "period_start",
            "campaigns",
            "spending_campaigns",
            "spent",
            "cost_share",
        ),
        [
            *(("day", *period) for period in daily_totals),
            ("week", date(2025, 2, 24), *daily_totals[0][1:]),
            ("week", *daily_totals[1]),
            ("month", march_date(1), 2, 1, 1, 0.05),
            ("all", march_date(2), 2, 1, 1, 0.05),
        ],
    )


def test_campaign_rolling_efficiency_counts_calendar_days(run):
    ledger = [
        make_ledger_row(1, spent=1, revenue=4),
        make_ledger_row(7, spent=2),
        make_ledger_row(8, spent=4),
        make_ledger_row(15),
    ]
    assert_rows(
        run("campaign_rolling_efficiency", ad_ledger=ledger).drop("campaign_id"),
        [
            (march_date(1), 1, 1, 4, 0, 0, 0.25, None),
            (march_date(7), 2, 3, 4, 0, 0, 0.75, None),
            (march_date(8), 2, 6, 0, 1, 4, None, 0.25),
            (march_date(15), 1, 0, 0, 6, 0, None, None),
        ],
    )


def test_ad_spend_pacing_compares_with_same_time_on_previous_day(run):
    ledger = [
        make_ledger_row(1, 9, spent=4),
        make_ledger_row(1, 10, spent=9),
        make_ledger_row(2, 8),
        make_ledger_row(2, 9, spent=6),
    ]
    pacing_df = run(
        "ad_spend_pacing", ad_ledger=[*ledger, make_ledger_row(4, 9, spent=1)]
    ).filter(f"day > '{march_date(1)}'")
    assert_rows(
        pacing_df.drop("campaign_id", "day"),
        [
            (timestamp_at(8, march_date(2)), 0, None, None, None),
            (timestamp_at(9, march_date(2)), 6, 4, timestamp_at(9, march_date(1)), 1.5),
            (timestamp_at(9, march_date(4)), 1, None, None, None),
        ],
    )


def test_ad_idle_spells_span_days_but_end_at_null_views(run):
    ledger = [
        make_ledger_row(day, views=views)
        for day, views in {1: 0, 5: 0, 6: None, 7: -1, 8: 0}.items()
    ]
    timestamps = {day: timestamp_at(9, march_date(day)) for day in range(9)}
    expected = [
        (1, timestamps[1], timestamps[5], 2, None, timestamps[6]),
        (1, timestamps[8], timestamps[8], 1, timestamps[7], None),
    ]
    assert_rows(run("ad_idle_spells", ad_ledger=ledger), expected)


def test_ad_spend_anomalies_require_more_than_five_deviations_and_complete_day(run):
    recent_spend_by_campaign = {1: [15], 2: [16], 3: [4], 4: [10, 99]}
    ledger = [
        make_ledger_row(day, campaign=campaign, spent=spent)
        for campaign, recent_spend in recent_spend_by_campaign.items()
        for day, spent in enumerate([9, 9, 9, 10, 11, 11, 11, *recent_spend], 1)
    ]
    expected = [
        (2, march_date(8), 16, 10.0, 1.0, "high"),
        (3, march_date(8), 4, 10.0, 1.0, "low"),
    ]
    assert_rows(run("ad_spend_anomalies", ad_ledger=ledger), expected)


def test_search_period_comparison_skips_invalid_ranks(run):
    metrics_by_day = {1: (99, 1.0), 2: (4, 0.0), 4: (None, nan), 5: (5, 3.0)}
    history = [
        make_search_row(1, "tea", day, clicks=clicks, rank=rank)
        for day, (clicks, rank) in metrics_by_day.items()
    ]
    comparison_df = run("search_period_comparison", search_history=history).filter(
        f"day = '{march_date(5)}'"
    )
    assert_rows(
        comparison_df, [(1, "tea", march_date(5), 5, 4, 0, 0, 3.0, None, 1, 0.25)]
    )


def test_search_funnel_by_sku_breaks_ties_by_clicks_then_keyword(run):
    history = [
        make_search_row(1, "a", 3, orders=1, clicks=1, rank=inf, frequency=9),
        make_search_row(1, "c", 3, orders=1, clicks=2, rank=2.0, frequency=3),
        make_search_row(1, "b", 9, orders=1, clicks=2, rank=6.0, frequency=1),
    ]
    assert_rows(
        run("search_funnel_by_sku", search_history=history),
        [(1, march_date(3), 3, 5, 0, 3, 0.0, None, 3.0, "b")],
    )


def test_phrase_sku_competition_requires_two_ranked_skus(run):
    history = [
        make_search_row(2, "tea", 1, rank=3.0, clicks=4),
        make_search_row(1, "tea", 1, rank=3.0),
    ]
    history += [make_search_row(3, "tea", 1, rank=0.0, clicks=9)]
    history += [
        make_search_row(1, "mug", 1, rank=1.0),
        make_search_row(2, "mug", 1, rank=nan),
    ]
    competition_df = run("phrase_sku_competition", search_history=history).drop("day")
    assert_rows(
        competition_df,
        [("tea", 1, 3.0, 2, 1, 1, 3.0, 0.0), ("tea", 2, 3.0, 2, 2, 1, 3.0, 1.0)],
    )


def test_search_phrase_churn_reports_week_when_all_phrases_are_lost(run):
    history = [
        make_search_row(1, "old", 3, clicks=2),
        make_search_row(1, "both", 9),
        make_search_row(1, "both", 10, clicks=1),
    ]
    history += [make_search_row(1, "Old", 16, clicks=5), make_search_row(2, "late", 17)]
    expected = [
        (1, march_date(10), 1, 1, 1, 5, 2),
        (1, march_date(17), 0, 0, 2, 0, 6),
        (2, march_date(17), 1, 0, 0, 0, 0),
    ]
    assert_rows(run("search_phrase_churn", search_history=history), expected)


def test_search_word_demand_counts_phrase_frequency_once(run):
    history = [
        make_search_row(sku, "Чай, чай 2", 1, frequency=10 * sku, clicks=1)
        for sku in (1, 2)
    ]
    history += [
        make_search_row(1, "чаи\N{COMBINING BREVE}", 1, frequency=5, orders=3),
        make_search_row(1, "?!", 1, frequency=9),
    ]
    assert_rows(
        run("search_word_demand", search_history=history),
        [("чай", 2, 2, 25, 2, 3), ("2", 1, 2, 20, 2, 0)],
    )


def test_category_concentration_handles_tied_leaders_and_zero_revenue(run):
    history = [
        make_position_row("A", 1, 2, 40),
        make_position_row("B", 1, 1, 40),
        make_position_row("C", 1, 3, 10),
        make_position_row("D", 1, 4, 10),
    ]
    history += [make_position_row("Z", 2, 1, 0), make_position_row("Y", 2, 1, 0)]
    expected = [
        ("tea", march_date(1), 4, 100, "B", 0.9, 0.34),
        ("tea", march_date(2), 2, 0, "Y", None, None),
    ]
    assert_rows(run("category_concentration", position_history=history), expected)


def test_rating_drop_alerts_skip_unrated_days(run):
    daily_ratings = [(10, 4.9), (11, nan), (12, None), (9, 4.5), (9, 4.5), (None, 4.0)]
    alerts_df = run(
        "rating_drop_alerts",
        rating_history=[
            ("1", *row, march_date(day)) for day, row in enumerate(daily_ratings, 1)
        ],
    )
    expected = [
        (march_date(4), 4.5, march_date(1), 4.9, 4.9, -1),
        (march_date(6), 4.0, march_date(5), 4.5, 4.9, None),
    ]
    assert_rows(alerts_df.drop("sku"), expected)


def test_review_growth_weekly_compares_with_last_non_null_count(run):
    ratings_by_day = {3: (5, 4.0), 8: (10, 4.5), 9: (None, 4.6), 18: (5, None)}
    growth_df = run(
        "review_growth_weekly",
        rating_history=[
            ("1", *row, march_date(day)) for day, row in ratings_by_day.items()
        ],
    )
    expected = [
        (march_date(3), march_date(8), 10, 4.5, None, None),
        (march_date(17), march_date(18), 5, None, -5, -0.5),
    ]
    assert_rows(growth_df.drop("sku"), expected)


def test_offer_price_intervals_open_new_interval_when_price_reverts(run):
    history = [
        make_offer_row(1, 100, 90),
        make_offer_row(5, 100, 95),
        make_offer_row(6, 120, 99),
        make_offer_row(9, 100, 80),
    ]
    assert_rows(
        run("offer_price_intervals", offer_history=history).drop("sku_seller"),
        [
            (march_date(1), march_date(6), 100, None, 2, 90, 95),
            (march_date(6), march_date(9), 120, 100, 1, 99, 99),
            (march_date(9), None, 100, 120, 1, 80, 80),
        ],
    )


def test_offer_price_calendar_includes_forward_filled_prices_in_30_day_minimum(run):
    calendar_df = run(
        "offer_price_calendar",
        offer_history=[
            make_offer_row(1, 100, 50),
            make_offer_row(3, 100, 90),
            make_offer_row(32, 100, 95),
        ],
    )
    staleness_by_day = {1: 0, 2: 1, **{day: day - 3 for day in range(3, 32)}, 32: 0}
    expected = [
        (march_date(day), stale_days, 50 if day < 32 else 90)
        for day, stale_days in staleness_by_day.items()
    ]
    assert_rows(calendar_df.select("day", "stale_days", "lowest_display_30d"), expected)


def test_cofinancing_daily_summary_uses_exact_percentiles(run):
    history = [
        make_offer_row(1, 100, 100 - discount, discount / 100, str(discount))
        for discount in range(-2, 28)
    ]
    assert_rows(
        run("cofinancing_daily_summary", offer_history=history),
        [(march_date(1), 30, 27, 2, 378, 0.0, 0.12, 0.24)],
    )


def test_stream_api_error_windows_assign_late_response_by_event_time(run):
    responses = [
        make_response(1, "ad_stats", None, status=204),
        make_response(2, "prices_after", None, status=204),
    ] * 2
    responses.append(
        make_response(3, "ad_stats", None, status=429, fetched_at=timestamp_at(200))
    )
    responses.append(
        make_response(
            4, "ad_stats", None, status=None, attempt=2, fetched_at=timestamp_at(9.99)
        )
    )
    assert_rows(
        run("stream_api_error_windows", api_responses=responses).drop("account_id"),
        [
            ("ad_stats", timestamp_at(9), 2, 2, 0, 1, 1),
            ("ad_stats", timestamp_at(200), 1, 1, 1, 0, 0),
            ("prices_after", timestamp_at(9), 1, 0, 0, 0, 0),
        ],
    )


def test_stream_ad_replay_filter_keeps_first_arrival_and_very_late_records(run):
    polls = [
        poll(1, 10, 100),
        poll(1, 10, 100),
        poll(2, 900, 7),
        poll(3, 10, 999, day=YESTERDAY),
        poll(4, 9, 30),
    ]
    snapshots_df = run("stream_ad_replay_filter", api_responses=polls).select(
        "api_received_at", "views"
    )
    assert_rows(
        snapshots_df,
        [(timestamp_at(10), 100), (timestamp_at(900), 7), (timestamp_at(9), 30)],
    )
