"""Category-level reports on the stored competitor rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs, ratio
from stallbook.operators.cooccurrence import day_bitmaps, members_per_day
from stallbook.operators.graph import find_ancestors
from stallbook.operators.ordering import top_per_group
from stallbook.reports.competitors import RANKING
from stallbook.runtime import materialize_to_parquet
from stallbook.schemas import CATEGORY_TREE, POSITION_HISTORY
from stallbook.sources.tables import read_table


def concentration(history: DataFrame) -> DataFrame:
    """Compute each ranking's top seller, top-three revenue share and Herfindahl index."""
    totals = history.groupBy(*RANKING).agg(
        *exprs(
            "count(*) AS sellers",
            "sum(revenue) AS revenue",
            "sum(pow(revenue, 2)) AS squares",
        )
    )
    top_sellers = top_per_group(
        history, RANKING, [desc("revenue"), "position", "seller"], 3, "place"
    )
    top_seller_stats = top_sellers.groupBy(*RANKING).agg(
        *exprs("min_by(seller, place) AS leader", "sum(revenue) AS top3")
    )
    return totals.join(top_seller_stats, RANKING).select(
        *RANKING,
        "sellers",
        "revenue",
        "leader",
        ratio("top3", "revenue").alias("top3_fraction"),
        ratio("squares / revenue", "revenue").alias("concentration"),
    )


@entry_point
def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily market concentration per category."""
    return concentration(read_table(spark, data_dir, POSITION_HISTORY))


def tree_rollup(tree: DataFrame, history: DataFrame) -> DataFrame:
    """Compute daily totals per node over the distinct category names of the node and its descendants."""
    ancestors = find_ancestors(
        tree.selectExpr("category_id AS node", "parent_id AS parent")
    )
    with_names = ancestors.join(
        tree.selectExpr("category_id AS node", "category"), "node"
    )
    subtree_categories = materialize_to_parquet(
        with_names.selectExpr("ancestor AS category_id", "category").distinct()
    )
    node_day_key = ["category_id", "day"]
    category_revenue = (
        history.groupBy(*RANKING)
        .agg(F.sum("revenue").alias("revenue"))
        .join(subtree_categories, "category")
    )
    totals = category_revenue.groupBy(*node_day_key).agg(
        *exprs("sum(revenue) AS revenue", "count(*) AS categories")
    )
    category_bitmaps = day_bitmaps(history, "seller", "category").withColumnRenamed(
        "venue", "category"
    )
    node_bitmaps = category_bitmaps.join(
        subtree_categories, "category"
    ).withColumnRenamed("category_id", "venue")
    seller_counts = members_per_day(node_bitmaps).toDF(*node_day_key, "sellers")
    nodes = totals.join(seller_counts, node_day_key).join(
        tree.select("category_id", "category"), "category_id"
    )
    return nodes.select(*node_day_key, "category", "revenue", "sellers", "categories")


@entry_point
def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up competitor revenue through a category tree of arbitrary depth."""
    tree = read_table(spark, data_dir, CATEGORY_TREE)
    return tree_rollup(tree, read_table(spark, data_dir, POSITION_HISTORY))
