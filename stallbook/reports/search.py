"""Search performance reports for the seller's SKUs. A rank of 0 means that the source report had no rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    row_number,
    when,
)

from stallbook.catalog import entry_point
from stallbook.functions.clock import week_start
from stallbook.functions.measures import exprs, is_finite_positive, ratio, sum_columns
from stallbook.functions.payloads import PHRASES_PER_SKU
from stallbook.functions.text import distinct_words
from stallbook.operators.ordering import top_per_group, with_row_number
from stallbook.runtime import checkpoint
from stallbook.schemas import SEARCH_HISTORY
from stallbook.sources.search_items import load_latest_search_items
from stallbook.sources.tables import read_table


def top_phrases(items: DataFrame, limit: int = PHRASES_PER_SKU) -> DataFrame:
    """Return the top phrases per SKU and day by add-to-cart conversion, numbered for display by search rank."""
    conversion_order = [desc_nulls_last("open_to_cart"), "keyword"]
    rank_window = Window.partitionBy("sku", "day").orderBy(
        asc_nulls_last("rank"), "keyword"
    )
    top_items = top_per_group(items, ["sku", "day"], conversion_order, limit, "top_no")
    display_no = row_number().over(rank_window).alias("display_no")
    return top_items.select(
        "sku", "day", "keyword", "open_to_cart", "rank", "top_no", display_no
    )


@entry_point
def top_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's 30 best-converting search phrases per day, numbered by average position."""
    return top_phrases(
        load_latest_search_items(spark, data_dir, "open_to_cart", "rank")
    )


def period_comparison(history: DataFrame) -> DataFrame:
    """Compare the two-day window ending on each row's day with the preceding two-day window."""
    window_spec = "PARTITION BY sku, keyword ORDER BY day"
    period_windows = {
        "current": f"OVER ({window_spec} RANGE BETWEEN 1 PRECEDING AND CURRENT ROW)",
        "past": f"OVER ({window_spec} RANGE BETWEEN 3 PRECEDING AND 2 PRECEDING)",
    }
    period_metrics = history.withColumn(
        "rank", when(is_finite_positive("rank"), col("rank"))
    ).selectExpr(
        *SEARCH_HISTORY.key,
        *(
            f"coalesce(sum({metric}) {window}, 0) AS {metric}_{period}"
            for metric in ("clicks", "orders")
            for period, window in period_windows.items()
        ),
        *(
            f"avg(rank) {window} AS rank_{period}"
            for period, window in period_windows.items()
        ),
        f"int(count(*) {period_windows['past']}) AS past_days",
    )
    return period_metrics.withColumn(
        "clicks_growth", ratio("clicks_current - clicks_past", "clicks_past")
    )


@entry_point
def search_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling two-day search metrics with the preceding two days for each SKU and phrase."""
    return period_comparison(read_table(spark, data_dir, SEARCH_HISTORY))


def weekly_funnel(history: DataFrame) -> DataFrame:
    """Aggregate clicks, baskets and orders per SKU and week, with the demand-weighted rank and top phrase."""
    funnel_cols = ("clicks", "baskets", "orders")
    weight = when(
        is_finite_positive("rank") & is_finite_positive("frequency"),
        expr("double(frequency)"),
    )
    weighted = history.withColumns(
        {
            "week_start": week_start("day"),
            "weight": weight,
            "rank_mass": weight * col("rank"),
        }
    )
    by_phrase = weighted.groupBy("sku", "week_start", "keyword").agg(
        *sum_columns(*funnel_cols, "weight", "rank_mass")
    )
    weekly_totals = by_phrase.groupBy("sku", "week_start").agg(
        *exprs(
            "count(*) AS phrases",
            "min((-orders, -clicks, keyword)).keyword AS best_keyword",
        ),
        *sum_columns(*funnel_cols, "weight", "rank_mass"),
    )
    return weekly_totals.select(
        "sku",
        "week_start",
        "phrases",
        *funnel_cols,
        ratio("baskets", "clicks").alias("basket_rate"),
        ratio("orders", "baskets").alias("order_rate"),
        ratio("rank_mass", "weight").alias("weighted_rank"),
        "best_keyword",
    )


@entry_point
def search_funnel_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's weekly search funnel, from clicks to baskets to orders."""
    return weekly_funnel(read_table(spark, data_dir, SEARCH_HISTORY))


def keyword_cannibalization(history: DataFrame) -> DataFrame:
    """Rank all competing SKUs for each phrase and day that has at least two ranked SKUs."""
    group_keys = ["keyword", "day"]
    ranked = history.filter(is_finite_positive("rank")).select(
        *group_keys, "sku", "rank", "clicks"
    )
    group_stats = ranked.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS contenders",
            "min((rank, sku)) AS leader",
            "sum(clicks) AS contest_clicks",
        )
    )
    numbered = with_row_number(ranked, group_keys, ["rank", "sku"], "place")
    return numbered.join(group_stats.filter("contenders > 1"), group_keys).select(
        *group_keys,
        "sku",
        "rank",
        "contenders",
        "place",
        *exprs("leader.sku AS leader_sku", "leader.rank AS leader_rank"),
        ratio("coalesce(clicks, 0)", "contest_clicks").alias("click_share"),
    )


@entry_point
def phrase_sku_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases on which the seller's own SKUs compete, comparing each SKU with the top-ranked one."""
    return keyword_cannibalization(read_table(spark, data_dir, SEARCH_HISTORY))


def phrase_churn(history: DataFrame) -> DataFrame:
    """Count gained, retained and lost phrases, and gained and lost clicks, per SKU and week after the table's first."""
    weekly = history.groupBy("sku", "keyword", week_start("day").alias("week")).agg(
        *sum_columns("clicks")
    )
    week_window = "OVER (PARTITION BY sku, keyword ORDER BY week)"
    with_status = weekly.selectExpr(
        "*",
        f"if(lag(week) {week_window} <=> date_sub(week, 7), 'kept', 'gained') AS this_week",
        f"if(lead(week) {week_window} <=> date_add(week, 7), NULL, 'lost') AS next_week",
    )
    churn_events = with_status.selectExpr(
        "sku",
        "clicks",
        "stack(2, week, this_week, date_add(week, 7), next_week) AS (week_start, fate)",
    )
    first_day, last_day = (
        history.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    in_range = (
        isnotnull("fate")
        & (col("week_start") > first_day)
        & (col("week_start") <= last_day)
    )
    agg_exprs = exprs(
        *(
            f"count_if(fate = '{status}') AS {status}"
            for status in ("gained", "kept", "lost")
        ),
        *(
            f"sum(if(fate = '{status}', clicks, 0)) AS {status}_clicks"
            for status in ("gained", "lost")
        ),
    )
    return churn_events.filter(in_range).groupBy("sku", "week_start").agg(*agg_exprs)


@entry_point
def search_phrase_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrases that each SKU gained, retained and lost week over week."""
    return phrase_churn(read_table(spark, data_dir, SEARCH_HISTORY))


def word_demand(history: DataFrame) -> DataFrame:
    """Aggregate search metrics by word. A phrase's search volume is counted once per day, not once per SKU."""
    daily_totals = history.groupBy("keyword", "day").agg(
        expr("max(coalesce(frequency, 0)) AS demand"), *sum_columns("clicks", "orders")
    )
    phrase_totals = daily_totals.groupBy("keyword").agg(
        *sum_columns("demand", "clicks", "orders")
    )
    words = checkpoint(
        phrase_totals.withColumn("word", explode(distinct_words(col("keyword"))))
    )
    word_totals = words.groupBy("word").agg(
        expr("count(*) AS phrases"), *sum_columns("demand", "clicks", "orders")
    )
    sku_words = (
        history.select("keyword", "sku")
        .distinct()
        .join(words.select("keyword", "word"), "keyword")
    )
    sku_counts = sku_words.groupBy("word").agg(expr("count(DISTINCT sku) AS skus"))
    return word_totals.join(sku_counts, "word").select(
        "word", "phrases", "skus", "demand", "clicks", "orders"
    )


@entry_point
def search_word_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, clicks and orders for each search word, for use in writing product titles."""
    return word_demand(read_table(spark, data_dir, SEARCH_HISTORY))
