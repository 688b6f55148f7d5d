"""Recommend new search phrases for each SKU based on the phrases of similar SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.operators.ordering import top_per_group, with_row_number
from stallbook.runtime import run_concurrently, checkpoint
from stallbook.schemas import SEARCH_HISTORY, Table
from stallbook.sinks.store import Store
from stallbook.sources.tables import read_table

MAX_SUGGESTIONS = 10

# Number of MinHash functions used to assign SKUs to buckets.
NUM_HASHES = 16
# Minimum fraction of a bucket's SKUs that must have a phrase for it to be a candidate.
MIN_SUPPORT = 0.1

HIT_RATES = Table(
    "recommendation_hit_rates",
    "hidden_phrases bigint, model_hit_rate double, baseline_hit_rate double",
)

_PAIR_KEY = ["sku", "keyword"]


def _assign_minhash_buckets(known_pairs: DataFrame) -> DataFrame:
    """Assign each SKU to the bucket (``circle``) of its minimum-hash phrase under each hash function.

    Two SKUs collide with a probability equal to their Jaccard similarity, so a SKU's buckets are a
    similarity-weighted sample of its neighbours. This avoids generating SKU pairs.
    """
    minhash_sql = ", ".join(
        f"min_by(xxhash64(keyword), xxhash64({seed}, keyword))"
        for seed in range(NUM_HASHES)
    )
    sku_buckets = known_pairs.groupBy("sku").agg(
        expr(f"array_distinct(array({minhash_sql})) AS circles")
    )
    return sku_buckets.selectExpr("sku", "explode(circles) AS circle")


def suggest_phrases(known_pairs: DataFrame, limit: int = MAX_SUGGESTIONS) -> DataFrame:
    """Rank new phrases for each SKU by their support in its MinHash buckets.

    ``known_pairs`` must contain distinct (sku, keyword) rows. Support is squared, so high support in one
    bucket outweighs low support in several.
    """
    memberships = checkpoint(_assign_minhash_buckets(known_pairs))
    bucket_sizes = (
        memberships.groupBy("circle").agg(expr("count(*) AS size")).filter("size > 1")
    )
    phrase_counts = (
        memberships.join(known_pairs, "sku").groupBy("circle", "keyword").count()
    )
    candidates = phrase_counts.join(bucket_sizes, "circle").filter(
        f"count >= {MIN_SUPPORT} * size"
    )
    # Integer sums don't depend on summation order, which keeps ties and rankings deterministic.
    votes = candidates.selectExpr(
        "circle", "keyword", "bigint(1e6 * pow(count / size, 2)) AS vote"
    )
    scores = (
        memberships.join(votes, "circle")
        .groupBy(*_PAIR_KEY)
        .agg(expr("sum(vote) AS score"))
    )
    new_pairs = scores.join(known_pairs, _PAIR_KEY, "left_anti")
    return top_per_group(
        new_pairs, ["sku"], [desc("score"), "keyword"], limit, "suggestion_no"
    ).drop("score")


def mark_holdout(history: DataFrame, min_phrases: int = 5) -> DataFrame:
    """Return distinct (sku, keyword) pairs with an ``is_hidden`` holdout flag.

    Holds out the middle phrase, in keyword order, of each SKU with at least ``min_phrases`` phrases.
    """
    pairs = checkpoint(history.select(*_PAIR_KEY).distinct())
    phrase_counts = pairs.groupBy("sku").agg(expr("count(*) AS size"))
    numbered = with_row_number(pairs, ["sku"], ["keyword"], "place").join(
        phrase_counts, "sku"
    )
    return numbered.selectExpr(
        *_PAIR_KEY, f"size >= {min_phrases} AND place = (size + 1) DIV 2 AS is_hidden"
    )


def popularity_baseline_ranks(known_pairs: DataFrame, holdout: DataFrame) -> DataFrame:
    """Rank each holdout phrase under a baseline that recommends the most popular phrases a SKU lacks.

    The baseline rank is the phrase's global rank minus the number of the SKU's known phrases ranked above it.
    """
    popularity = known_pairs.groupBy("keyword").agg(expr("count(*) AS skus"))
    global_ranks = checkpoint(
        with_row_number(popularity, [], [desc("skus"), "keyword"], "place").drop("skus")
    )
    known_ranks = known_pairs.join(global_ranks, "keyword").selectExpr(
        "sku", "place AS own_place"
    )
    grouped = (
        holdout.join(global_ranks, "keyword")
        .join(known_ranks, "sku")
        .groupBy(*_PAIR_KEY, "place")
    )
    return grouped.agg(expr("place - count_if(own_place < place) AS baseline_no")).drop(
        "place"
    )


@entry_point
def phrase_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend up to ten new phrases per SKU, holding out one phrase per eligible SKU for evaluation.

    Writes the holdout hit rate of both the model and a popularity baseline.
    """
    pairs = checkpoint(mark_holdout(read_table(spark, data_dir, SEARCH_HISTORY)))
    known_pairs, holdout = (
        pairs.filter(predicate).select(*_PAIR_KEY)
        for predicate in ("NOT is_hidden", "is_hidden")
    )
    suggestions, baseline = run_concurrently(
        spark,
        lambda: checkpoint(suggest_phrases(known_pairs)),
        lambda: checkpoint(popularity_baseline_ranks(known_pairs, holdout)),
    )
    hit_rate_exprs = exprs(
        "count(*) AS hidden_phrases",
        "try_divide(count(suggestion_no), count(*)) AS model_hit_rate",
        f"try_divide(count_if(baseline_no <= {MAX_SUGGESTIONS}), count(*)) AS baseline_hit_rate",
    )
    holdout_ranks = holdout.join(suggestions, _PAIR_KEY, "left").join(
        baseline, _PAIR_KEY, "left"
    )
    Store(spark, output_dir)[HIT_RATES].replace(holdout_ranks.agg(*hit_rate_exprs))
    return suggestions.join(pairs.filter("is_hidden"), _PAIR_KEY, "left").fillna(
        False, "is_hidden"
    )
