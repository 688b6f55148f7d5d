"""Approximate search metrics from mergeable sketches: a single pass, with shuffle size independent of row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from stallbook.catalog import entry_point
from stallbook.functions.clock import calendar_periods, week_start
from stallbook.functions.measures import exprs, is_finite_positive
from stallbook.schemas import SEARCH_HISTORY, Table
from stallbook.sinks.store import Store
from stallbook.sources.tables import read_table

# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
REGISTER_BITS = 14

REACH_SUMMARIES = Table(
    "reach_summaries", "day date, row_count bigint, phrases binary, sku_phrases binary"
)


def daily_reach_summaries(history: DataFrame) -> DataFrame:
    """Build one row of HyperLogLog sketches per day. Phrases are hashed first because sketches skip empty strings."""
    return history.groupBy("day").agg(
        *exprs(
            "count(*) AS row_count",
            f"hll_sketch_agg(xxhash64(keyword), {REGISTER_BITS}) AS phrases",
            f"hll_sketch_agg(xxhash64(sku, keyword), {REGISTER_BITS}) AS sku_phrases",
        )
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in ("phrases", "sku_phrases")
    )
    by_period = summaries.select("*", inline(calendar_periods(col("day")))).groupBy(
        "grain", "period_start"
    )
    return by_period.agg(*exprs("sum(row_count) AS row_count", *estimates))


@entry_point
def approx_phrase_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct phrases and SKU-phrase pairs per day, week and month."""
    summaries = daily_reach_summaries(read_table(spark, data_dir, SEARCH_HISTORY))
    return reach_by_period(Store(spark, output_dir).publish(REACH_SUMMARIES, summaries))


def rank_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p10, p50 and p90 rank of each phrase, with a quantile error of at most 1/``accuracy``."""
    quantiles_sql = (
        f"percentile_approx(rank, array(0.1, 0.5, 0.9), {accuracy}) AS ranks"
    )
    by_phrase = history.filter(is_finite_positive("rank")).groupBy("keyword")
    return by_phrase.agg(*exprs("count(*) AS ranked_rows", quantiles_sql)).selectExpr(
        "keyword",
        "ranked_rows",
        "ranks[0] AS rank_p10",
        "ranks[1] AS rank_p50",
        "ranks[2] AS rank_p90",
    )


@entry_point
def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of search ranks across the seller's SKUs for each phrase."""
    return rank_quantiles(read_table(spark, data_dir, SEARCH_HISTORY))


def frequent_phrases(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every phrase with at least ``min_share`` of a week's rows, and none with less than half that share.

    A frequent-items sketch that tracks m items has an error of at most 3.5/m of the row count. It is sized to keep
    the error within a quarter of ``min_share``, and the reporting threshold is three quarters of ``min_share``.
    """
    threshold = 0.75 * min_share
    max_items = math.ceil(3.5 / (0.25 * min_share))
    weekly_top_k = history.groupBy(week_start("day").alias("week_start")).agg(
        *exprs(
            "count(*) AS week_rows",
            f"approx_top_k(keyword, {math.ceil(2 / min_share)}, {max_items}) AS top",
        )
    )
    phrase_counts = weekly_top_k.selectExpr(
        "week_start", "week_rows", "inline(top) AS (keyword, estimated_rows)"
    )
    frequent = phrase_counts.filter(
        col("estimated_rows") >= col("week_rows") * threshold
    )
    return frequent.select("week_start", "keyword", "week_rows", "estimated_rows")


@entry_point
def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's generic phrases, which appear for a large share of all SKUs."""
    return frequent_phrases(read_table(spark, data_dir, SEARCH_HISTORY))
