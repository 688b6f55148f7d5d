"""Tests that models outperform their baselines on held-out data, without data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest

from stallbook.models import clicks, recommendations, spend_forecast, topics
from stallbook.schemas import AD_LEDGER, SEARCH_HISTORY
from tests.support.builders import DAY, make_df, write_tables
from tests.support.compare import assert_rows, collect_records, table_records
from tests.support.naive import group_rows


def split_click_data(data_dir):
    history = table_records(data_dir, SEARCH_HISTORY)
    first_test_day = max(row["day"] for row in history) - timedelta(days=6)
    valid_rows = [
        row
        for row in history
        if None not in (row["rank"], row["frequency"], row["clicks"])
        and 0 < row["rank"] < math.inf
        and row["frequency"] > 0
        and row["clicks"] >= 0
    ]
    return [r for r in valid_rows if r["day"] < first_test_day], [
        r for r in valid_rows if r["day"] >= first_test_day
    ]


def test_click_model_beats_median_baseline_and_writes_metrics(spark, sample_dir, store):
    train_rows, test_rows = split_click_data(sample_dir)
    scored_df = clicks.search_click_model(spark, sample_dir, store.root)
    assert_rows(scored_df.drop("expected_clicks"), test_rows)
    median_clicks = median(row["clicks"] for row in train_rows)
    baseline_mae = mean(abs(row["clicks"] - median_clicks) for row in test_rows)
    model_mae = mean(
        abs(row.clicks - row.expected_clicks) for row in scored_df.collect()
    )
    assert model_mae < 0.4 * baseline_mae
    assert_rows(
        store[clicks.CLICK_ERRORS].read(), [(len(test_rows), model_mae, baseline_mae)]
    )


def test_click_model_predicts_zero_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, search_history=[(1, "tea", DAY, 10, 2.0, 3)])
    assert_rows(clicks.search_click_model(spark, data_dir), [(1, "tea", DAY, 3, 0.0)])


def test_forecast_beats_naive_baseline_and_writes_metrics(spark, sample_dir, store):
    rows = spend_forecast.campaign_spend_forecast(
        spark, sample_dir, store.root
    ).collect()
    model_error = sum(abs(float(row.spent) - row.forecast_spent) for row in rows)
    naive_error = float(sum(abs(row.spent - row.naive_spent) for row in rows))
    assert model_error < 0.85 * naive_error
    assert_rows(
        store[spend_forecast.FORECAST_ERRORS].read(),
        [(len(rows), model_error, naive_error)],
    )
    assert not store[spend_forecast.NEXT_DAY_SPEND].read().isEmpty()


def test_forecast_does_not_leak_same_day_or_future_data(spark, sample_dir, tmp_path):
    ledger = table_records(sample_dir, AD_LEDGER)
    cutoff = max(row["day"] for row in ledger) - timedelta(days=3)
    altered_dir = write_tables(
        tmp_path,
        ad_ledger=[
            {**row, "spent": 7} if row["day"] >= cutoff else row for row in ledger
        ],
    )

    def forecast_through_cutoff(data_dir):
        return (
            spend_forecast.campaign_spend_forecast(spark, data_dir)
            .filter(f"day <= '{cutoff}'")
            .drop("spent")
        )

    assert_rows(
        forecast_through_cutoff(altered_dir),
        forecast_through_cutoff(sample_dir).collect(),
    )


def validate_and_get_hit_rates(spark, data_dir, store) -> tuple[float, float]:
    """Validate the recommendations and stored metrics, then return the model and baseline hit rates."""
    history_by_sku = group_rows(table_records(data_dir, SEARCH_HISTORY), "sku")
    phrases = {
        sku: sorted({row["keyword"] for row in rows})
        for sku, rows in history_by_sku.items()
    }
    held_out = {
        sku: keywords.pop(math.ceil(len(keywords) / 2) - 1)
        for sku, keywords in phrases.items()
        if len(keywords) >= 5
    }
    sku_counts = Counter(
        keyword for keywords in phrases.values() for keyword in keywords
    )
    suggestions = collect_records(
        recommendations.phrase_recommendations(spark, data_dir, store.root)
    )
    for sku, rows in group_rows(suggestions, "sku").items():
        assert sorted(row["suggestion_no"] for row in rows) == list(
            range(1, min(len(rows), 10) + 1)
        )
        assert len(
            group_rows(rows, "keyword").keys() & sku_counts.keys() - set(phrases[sku])
        ) == len(rows)
        assert all(
            row["is_hidden"] == (row["keyword"] == held_out.get(sku)) for row in rows
        )

    popular_keywords = sorted(
        sku_counts, key=lambda keyword: (-sku_counts[keyword], keyword)
    )
    baseline_hit_rate = mean(
        target in [k for k in popular_keywords if k not in phrases[sku]][:10]
        for sku, target in held_out.items()
    )
    hit_rates = sum(row["is_hidden"] for row in suggestions) / len(held_out), float(
        baseline_hit_rate
    )
    assert_rows(store[recommendations.HIT_RATES].read(), [(len(held_out), *hit_rates)])
    return hit_rates


def test_recommendations_recover_held_out_phrases(spark, sample_dir, store):
    model_hit_rate, baseline_hit_rate = validate_and_get_hit_rates(
        spark, sample_dir, store
    )
    assert model_hit_rate > max(0.4, baseline_hit_rate)


def test_topics_group_word_order_spelling_and_wording_variants(spark):
    kettle_phrases = [
        "acme kettle",
        "Kettle ACME!",
        "acme kettle 2 l",
        "steel kettle acme",
        "acme ketle",
        "acme",
    ]
    blanket_phrases = ["cosy blanket", "blanket cosy wool", "cosy blanket steel grey"]
    phrases_by_sku = {
        1: [*kettle_phrases, "home goods"],
        2: [*blanket_phrases, "goods, home"],
        3: ["🎁"],
    }
    history_df = make_df(
        spark,
        SEARCH_HISTORY,
        [
            (sku, keyword, DAY)
            for sku, keywords in phrases_by_sku.items()
            for keyword in keywords
        ],
    )
    expected = {
        "acme kettle": kettle_phrases,
        "blanket cosy": blanket_phrases,
        "goods home": ["home goods", "goods, home"],
        "🎁": ["🎁"],
    }
    topics_df = topics.assign_phrase_topics(history_df).select("topic", "keyword")
    assert_rows(
        topics_df,
        [
            (topic, keyword)
            for topic, keywords in expected.items()
            for keyword in keywords
        ],
    )


def test_topic_labels_include_short_words_but_not_prepositions_or_units(spark):
    templates = ["acme {}", "{} acme для дома 5 см", "{} 9 см для дачи acme"]
    products = ["чай", "мёд", "нож", "mp3"]
    rows = [
        (sku, template.format(product), DAY)
        for sku, product in enumerate(products)
        for template in templates
    ]
    topic_counts_df = (
        topics.assign_phrase_topics(make_df(spark, SEARCH_HISTORY, rows))
        .groupBy("topic")
        .count()
    )
    assert_rows(
        topic_counts_df,
        [("acme чай", 3), ("acme мёд", 3), ("acme нож", 3), ("acme mp3", 3)],
    )


def test_long_tail_phrases_inherit_topic_of_best_ranked_skus(spark):
    common_rows = [
        (sku, phrase, DAY)
        for sku, product in {1: "tea", 2: "mug"}.items()
        for phrase in (product, f"{product} {sku}")
    ]
    long_tail_rows = [
        (1, "tae", DAY, 1, 2.0, 3),
        (2, "tae", DAY, 1, 18.0, 1),
        (9, "Jar", DAY),
    ]
    topics_df = topics.assign_long_tail_topics(
        make_df(spark, SEARCH_HISTORY, common_rows),
        make_df(spark, SEARCH_HISTORY, long_tail_rows),
    )
    assert_rows(topics_df, [("tae", "tea", 0.9, 4, 0), ("Jar", "jar", 1.0, 0, 0)])
