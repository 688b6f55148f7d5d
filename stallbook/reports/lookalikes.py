"""SKU similarity based on shared search phrases, for finding substitutes and duplicate listings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs, sum_columns
from stallbook.operators.similarity import similar_sets
from stallbook.runtime import checkpoint
from stallbook.schemas import SEARCH_HISTORY
from stallbook.sources.tables import read_table

# Minimum Jaccard similarity of two SKUs' phrase sets for linking and nearest-neighbour search, respectively.
LINK_THRESHOLD = Fraction(1, 2)
SIMILARITY_THRESHOLD = Fraction(2, 5)


def sku_pairs(history: DataFrame, threshold: Fraction = LINK_THRESHOLD) -> DataFrame:
    pairs = similar_sets(history, "sku", "keyword", threshold).pairs()
    return pairs.selectExpr(
        "item_a AS sku_a",
        "item_b AS sku_b",
        "shared AS shared_phrases",
        "total AS all_phrases",
        "shared / total AS jaccard",
    )


@entry_point
def similar_sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all SKU pairs whose search phrases have a Jaccard similarity of at least 0.5."""
    return sku_pairs(read_table(spark, data_dir, SEARCH_HISTORY))


def nearest_skus(
    history: DataFrame, limit: int = 5, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    neighbours = similar_sets(history, "sku", "keyword", threshold).nearest(
        limit, exact=False
    )
    return neighbours.toDF("sku", "neighbour_sku", "neighbour_no", "jaccard")


@entry_point
def approx_nearest_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours per SKU. MinHash may miss candidates, but Jaccard scores are exact."""
    return nearest_skus(read_table(spark, data_dir, SEARCH_HISTORY))


def sku_clusters(history: DataFrame, threshold: Fraction = LINK_THRESHOLD) -> DataFrame:
    """Return each SKU's connected component, identified by its smallest SKU, with its size and total orders."""
    clusters = (
        similar_sets(history, "sku", "keyword", threshold)
        .clusters()
        .toDF("sku", "cluster_id")
    )
    skus = checkpoint(
        clusters.join(history.groupBy("sku").agg(*sum_columns("orders")), "sku")
    )
    cluster_stats = skus.groupBy("cluster_id").agg(
        *exprs("count(*) AS cluster_size", "sum(orders) AS cluster_orders")
    )
    return skus.join(cluster_stats, "cluster_id").select(
        "sku", "cluster_id", "cluster_size", "cluster_orders"
    )


@entry_point
def sku_phrase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs that are linked directly or transitively by search phrase similarity."""
    return sku_clusters(read_table(spark, data_dir, SEARCH_HISTORY))
