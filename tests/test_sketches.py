"""Check that estimates stay within their error bounds, even when the input exceeds sketch capacity."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import pytest

from stallbook.reports import search_sketches
from stallbook.schemas import SEARCH_HISTORY


def start_of_week(day):
    return day - timedelta(days=day.weekday())


def assert_frequent_phrases(estimates, exact_counts: Counter) -> None:
    weekly_totals = Counter()
    for (week, _), count in exact_counts.items():
        weekly_totals[week] += count
    assert {row[:2] for row in estimates} >= {
        key
        for key, count in exact_counts.items()
        if count * 1000 >= weekly_totals[key[0]]
    }
    for row in estimates:
        assert row.week_rows == weekly_totals[row.week_start]
        assert exact_counts[row[:2]] * 2000 >= row.week_rows
        assert abs(row.estimated_rows - exact_counts[row[:2]]) * 2000 <= row.week_rows


def test_estimates_stay_within_error_bounds_on_long_tail_phrases(spark):
    keyword_expr = "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 'mid ' || int(sqrt(id) / 2) ELSE string(id) END AS keyword"
    history_df = spark.range(600_000).selectExpr(
        "id AS sku", keyword_expr, "DATE'2025-03-17' AS day"
    )
    exact_counts = Counter(
        {
            row[:2]: row[2]
            for row in history_df.groupBy("day", "keyword").count().collect()
        }
    )
    assert_frequent_phrases(
        search_sketches.frequent_phrases(history_df).collect(), exact_counts
    )
    reach = search_sketches.reach_by_period(
        search_sketches.daily_reach_summaries(history_df)
    ).first()
    assert (reach.phrases, reach.sku_phrases) == pytest.approx(
        (len(exact_counts), 600_000), rel=0.05
    )
