"""Group search phrases into topics by search intent.

Phrases are normalised in three steps:

* Tokenisation: reduce each phrase to a set of words, ignoring order, case and punctuation.
* Spelling correction: replace a rare word with a much more frequent one at edit distance 1.
* Head word extraction: keep only *head* words, those found in a large share of some SKU's phrases, such as
  the product type and brand. Any word except a stop word can qualify, regardless of length.
  Sizes and colours are dropped. A brand-only phrase is then merged into the brand-and-product topic if
  nearly all of its SKUs have both head words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sort_array

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs, sum_columns
from stallbook.functions.text import distinct_words
from stallbook.operators.similarity import one_edit_apart
from stallbook.runtime import checkpoint
from stallbook.schemas import SEARCH_HISTORY, SEARCH_TAIL
from stallbook.sources.tables import read_table

# Russian and English prepositions, conjunctions, articles and units, which don't identify a product.
STOP_WORDS = (
    "без в во для до за и из или к ко на над о об от по под при про с со у через "
    "a an and at by for from in of on or the to with without "
    "мм см м мл л г кг шт mm cm m ml l g kg pcs"
).split()
# Minimum number of letters for spelling correction. One edit turns a short word or a number into another valid one.
MIN_CORRECTION_LENGTH = 4
# A correction must occur in at least this many times as many phrases as the misspelling.
SPELLING_FREQUENCY_RATIO = 4
# A SKU's head word must occur in at least this fraction of its phrases, and in at least two.
MIN_HEAD_SHARE = 0.4
# A word must be a head word of the SKU in at least this fraction of the listings that contain it.
# This filters out words such as sizes, which qualify only by chance.
MIN_HEAD_CONSISTENCY = 0.3
# A head word set is expanded to a SKU's superset if more than this fraction of its listings agree.
MIN_AGREEMENT = 0.7


def find_spelling_corrections(phrase_words: DataFrame) -> DataFrame:
    """Map each likely misspelt ``word`` to its ``fixed`` spelling, choosing the most frequent candidate."""
    vocabulary = checkpoint(phrase_words.groupBy("word").agg(expr("count(*) AS uses")))
    similar_pairs = one_edit_apart(vocabulary, "word").selectExpr(
        "stack(2, text_a, text_b, text_b, text_a)"
    )
    candidates = (
        similar_pairs.toDF("word", "fixed")
        .join(vocabulary, "word")
        .join(vocabulary.toDF("fixed", "more"), "fixed")
    )
    corrections = candidates.filter(f"more >= {SPELLING_FREQUENCY_RATIO} * uses")
    return corrections.groupBy("word").agg(
        expr("max_by(fixed, (more, fixed)) AS fixed")
    )


def _extract_content_words(phrases: DataFrame) -> DataFrame:
    """Return distinct (keyword, word) pairs after stop word removal and spelling correction."""
    words = phrases.selectExpr("keyword", "explode(words) AS word").filter(
        ~col("word").isin(STOP_WORDS)
    )
    long_words = words.filter(
        col("word").rlike(rf"\A\p{{L}}{{{MIN_CORRECTION_LENGTH},}}\z")
    )
    corrected = words.join(find_spelling_corrections(long_words), "word", "left")
    return corrected.selectExpr("keyword", "coalesce(fixed, word) AS word").distinct()


def _find_sku_head_words(listings: DataFrame, words: DataFrame) -> DataFrame:
    """Find each SKU's head words. The frequency threshold keeps this set small, even for SKUs with many phrases."""
    phrase_counts = listings.groupBy("sku").agg(expr("count(*) AS phrases"))
    word_counts = (
        listings.join(words, "keyword")
        .groupBy("sku", "word")
        .agg(expr("count(*) AS uses"))
    )
    word_counts = word_counts.join(phrase_counts, "sku").withColumn(
        "heads", expr(f"uses >= greatest(2, {MIN_HEAD_SHARE} * phrases)")
    )
    consistency = word_counts.groupBy("word").agg(
        expr(f"sum(int(heads) * uses) >= {MIN_HEAD_CONSISTENCY} * sum(uses) AS usual")
    )
    return (
        word_counts.filter("heads")
        .join(consistency.filter("usual"), "word")
        .select("sku", "word")
    )


def _find_head_word_supersets(
    phrase_heads: DataFrame, listings: DataFrame, sku_heads: DataFrame
) -> DataFrame:
    """Map each ``heads`` set to the SKU head word superset (``completed``) that nearly all its listings share."""
    sku_head_sets = sku_heads.groupBy("sku").agg(
        expr("sort_array(collect_list(word)) AS completed")
    )
    votes = (
        phrase_heads.join(listings, "keyword")
        .join(sku_head_sets, "sku")
        .groupBy("heads", "completed")
        .count()
    )
    top_candidates = votes.groupBy("heads").agg(
        *exprs(
            "max_by(completed, count) AS completed",
            "max(count) / sum(count) AS agreement",
        )
    )
    supersets = top_candidates.filter(
        f"agreement > {MIN_AGREEMENT} AND size(array_except(heads, completed)) = 0"
    )
    return supersets.drop("agreement")


def assign_phrase_topics(history: DataFrame) -> DataFrame:
    """Return each ``keyword`` with its ``topic``, clicks and orders.

    If a phrase has no head words, its topic falls back to all of its words.
    """
    listings = checkpoint(
        history.groupBy("sku", "keyword").agg(*sum_columns("clicks", "orders"))
    )
    phrase_totals = listings.groupBy("keyword").agg(*sum_columns("clicks", "orders"))
    phrases = checkpoint(
        phrase_totals.withColumn("words", sort_array(distinct_words(col("keyword"))))
    )
    words = checkpoint(_extract_content_words(phrases))
    sku_heads = checkpoint(_find_sku_head_words(listings, words))
    head_words = words.join(sku_heads, "word", "left_semi")
    phrase_heads = checkpoint(
        head_words.groupBy("keyword").agg(
            expr("sort_array(collect_list(word)) AS heads")
        )
    )
    topics = phrase_heads.join(
        _find_head_word_supersets(phrase_heads, listings, sku_heads), "heads", "left"
    )
    topic_sql = "coalesce(nullif(array_join(coalesce(completed, heads, words), ' '), ''), keyword) AS topic"
    return phrases.join(topics, "keyword", "left").selectExpr(
        "keyword", topic_sql, "clicks", "orders"
    )


@entry_point
def phrase_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search phrase with its topic, the topic's most clicked phrase, and phrase and topic totals."""
    phrases = checkpoint(
        assign_phrase_topics(read_table(spark, data_dir, SEARCH_HISTORY))
    )
    topics = phrases.groupBy("topic").agg(
        *exprs(
            "min((-clicks, keyword)).keyword AS topic_phrase",
            "count(*) AS topic_phrases",
            "sum(clicks) AS topic_clicks",
            "sum(orders) AS topic_orders",
        )
    )
    return phrases.join(topics, "topic").select(*phrases.columns, *topics.columns[1:])


def _assign_sku_topics(df: DataFrame) -> DataFrame:
    """Assign each SKU the most frequent topic among its phrases."""
    listings = (
        df.select("sku", "keyword").distinct().join(assign_phrase_topics(df), "keyword")
    )
    return (
        listings.groupBy("sku", "topic")
        .count()
        .groupBy("sku")
        .agg(expr("min((-count, topic)).topic AS topic"))
    )


def assign_long_tail_topics(history: DataFrame, tail: DataFrame) -> DataFrame:
    """Return each ``keyword`` in ``tail`` with its ``topic``, ``confidence``, clicks and orders.

    Long-tail phrases often contain uncorrectable typos or synonyms, but the marketplace still returns
    relevant SKUs for them. Each SKU therefore votes for its topic in ``history``, falling back to its topic in
    ``tail``. Votes are weighted by reciprocal rank, and the confidence is the top topic's share of the vote.
    """
    sku_topics = _assign_sku_topics(history).union(
        _assign_sku_topics(
            tail.join(history.select("sku").distinct(), "sku", "left_anti")
        )
    )
    weight = expr("sum(1 / if(rank >= 1 AND rank < 1000, rank, 1000)) AS weight")
    sku_votes = (
        tail.groupBy("sku", "keyword")
        .agg(weight, *sum_columns("clicks", "orders"))
        .join(sku_topics, "sku")
    )
    # Round so that ties between topics don't depend on floating-point summation order.
    total_weight = F.round(F.sum("weight"), 9).alias("votes")
    topic_votes = sku_votes.groupBy("keyword", "topic").agg(
        total_weight, *sum_columns("clicks", "orders")
    )
    top_topic_exprs = exprs(
        "min_by(topic, (-votes, topic)) AS topic",
        "max(votes) / sum(votes) AS confidence",
    )
    return topic_votes.groupBy("keyword").agg(
        *top_topic_exprs, *sum_columns("clicks", "orders")
    )


@entry_point
def tail_phrase_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each long-tail phrase a topic from the SKUs in its search results, regardless of spelling."""
    return assign_long_tail_topics(
        read_table(spark, data_dir, SEARCH_HISTORY),
        read_table(spark, data_dir, SEARCH_TAIL),
    )
