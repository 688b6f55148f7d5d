"""Check physical plan properties that only matter at scale and are not visible in results on test data."""

from __future__ import annotations

import re

import pytest

from stallbook.catalog import get_entry_points
from stallbook.operators.validation import filter_valid
from stallbook.plans.loads import LOADS
from stallbook.runtime import ensure_parallelism

ENTRY_POINTS = get_entry_points()

# Maximum number of shuffles allowed for each lazily planned report.
EXPECTED_SHUFFLES = {
    "campaign_day_totals": 1,
    "ad_hourly_dashboard": 1,
    "ad_spend_pacing": 1,
    "ad_idle_spells": 2,
    "campaign_rolling_efficiency": 2,
    "ad_period_rollup": 3,
    "search_period_comparison": 1,
    "search_funnel_by_sku": 2,
    "approx_frequent_phrases": 1,
    "approx_rank_quantiles": 1,
    "rank_click_elasticity": 1,
    "category_concentration": 2,
    "rating_drop_alerts": 1,
    "review_growth_weekly": 1,
    "offer_price_intervals": 1,
    "offer_price_calendar": 1,
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_reports_stay_within_shuffle_limit_and_avoid_single_partition(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(ENTRY_POINTS[name](spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= EXPECTED_SHUFFLES[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "job, parser",
    [("ads", "parseJson"), ("search", "parseJson"), ("offers", "script|style")],
)
def test_captures_are_parsed_once_in_jvm_despite_filters(
    spark, sample_dir, plan_of, job, parser
):
    plan = plan_of(filter_valid(LOADS[job].all_readings(spark, sample_dir)).dropna())
    assert plan.count(parser) == 1
    assert not re.search("Python|MapInArrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(ENTRY_POINTS["ad_snapshot_extract"](spark, sample_dir))
    assert "EqualTo(endpoint,ad_stats)" in plan
    assert "asked_skus" not in plan


def test_top_phrases_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 30, Partial" in plan_of(
        ENTRY_POINTS["top_search_phrases"](spark, sample_dir)
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df
