"""Reconciliation of the snapshots taken before and after price resubmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs, sum_columns
from stallbook.operators.joins import salted_join
from stallbook.operators.keyed import last_per_key
from stallbook.operators.validation import filter_valid
from stallbook.sources.price_items import load_price_items
from stallbook.sources.responses import ITEM_ORDER

_SIDE_COUNTS = (
    "count_if(error IS NULL AND side = 'before') AS before_rows",
    "count_if(error IS NULL AND side = 'after') AS after_rows",
)


def compare_snapshots(records: DataFrame) -> DataFrame:
    """Left join 'before' to 'after' items on run, offer and product IDs, with an equality flag per price.

    The join is null-safe, but null prices compare as unequal because a missing price can't be verified.
    """
    items = filter_valid(records).withColumn(
        "product", struct("run_id", "offer_id", "product_id")
    )
    # The position distinguishes duplicate items, so they are spread across salt buckets.
    position_columns = ("page_no", "item_no")
    after = items.filter("side = 'after'").selectExpr(
        "product",
        *(
            f"{name} AS {name}_after"
            for name in ("min_price", "price", "offer_id", *position_columns)
        ),
    )
    before = items.filter("side = 'before'").select(
        "product", "product.*", "min_price", "price", *position_columns
    )
    pairs = salted_join(before, after, ["product"], "left")
    return pairs.selectExpr(
        "run_id",
        "min_price",
        "price",
        "offer_id",
        "product_id",
        "min_price_after",
        "price_after",
        "offer_id_after",
        "coalesce(min_price = min_price_after, false) AS equal_min_price",
        "coalesce(price = price_after, false) AS equal_price",
    )


def reconciliation_summary(records: DataFrame) -> DataFrame:
    """Compute a per-run summary of ``compare_snapshots`` without performing the join.

    A product with b 'before' rows and a 'after' rows yields b * a pairs, and the same holds for the pairs
    that match on a given price. Row counts are therefore sufficient, even with duplicate products.
    """
    product_key = ["run_id", "offer_id", "product_id"]
    row_counts = records.groupingSets(
        [product_key, [*product_key, "min_price"], [*product_key, "price"]],
        *product_key,
        "min_price",
        "price",
    ).agg(
        expr("grouping(min_price) + grouping(price) = 2 AS is_product"),
        *exprs(*_SIDE_COUNTS),
    )
    partial_counts = row_counts.selectExpr(
        "run_id",
        "if(is_product, before_rows, 0) AS before_rows",
        "if(is_product, after_rows, 0) AS after_rows",
        "if(is_product, before_rows * greatest(after_rows, 1), 0) AS compared_rows",
        "if(min_price IS NULL, 0, before_rows * after_rows) AS equal_min_prices",
        "if(price IS NULL, 0, before_rows * after_rows) AS equal_prices",
    )
    run_totals = partial_counts.groupBy("run_id").agg(
        *sum_columns(*partial_counts.columns[1:])
    )
    return run_totals.selectExpr(
        "run_id",
        "before_rows",
        "after_rows",
        "compared_rows",
        "compared_rows - equal_min_prices AS min_price_mismatches",
        "compared_rows - equal_prices AS price_mismatches",
        "least(equal_min_prices, equal_prices) = compared_rows AS all_equal",
    )


@entry_point
def reconciliation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether resubmission left all prices in each run unchanged, with snapshot row counts."""
    return reconciliation_summary(load_price_items(spark, data_dir))


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Classify each run's changed products as 'added', 'removed', 'duplicated', 'repriced' or 'renamed'."""
    item_aggs = (
        f"max(if(side = '{side}', struct(min_price, price, offer_id), NULL)) AS {side}"
        for side in ("before", "after")
    )
    valid_items = filter_valid(records).filter("product_id IS NOT NULL")
    products = valid_items.groupBy("run_id", "product_id").agg(
        *exprs(*_SIDE_COUNTS, *item_aggs)
    )
    change_kind_sql = """
        CASE WHEN before_rows = 0 THEN 'added'
             WHEN after_rows = 0 THEN 'removed'
             WHEN before_rows > 1 OR after_rows > 1 THEN 'duplicated'
             WHEN NOT (before.min_price <=> after.min_price AND before.price <=> after.price) THEN 'repriced'
             WHEN NOT before.offer_id <=> after.offer_id THEN 'renamed' END AS change_kind"""
    delta_exprs = (
        f"CAST(if(before_rows = 1 AND after_rows = 1, after.{name} - before.{name}, NULL) AS decimal(18,2)) "
        f"AS {name}_change"
        for name in ("price", "min_price")
    )
    changes = products.selectExpr(
        "run_id",
        "product_id",
        change_kind_sql,
        "before_rows",
        "after_rows",
        *delta_exprs,
    )
    return changes.filter("change_kind IS NOT NULL")


@entry_point
def price_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each run's two snapshots, including the added products that ``compare_snapshots`` omits."""
    return snapshot_changes(load_price_items(spark, data_dir))


def min_price_violations(records: DataFrame) -> DataFrame:
    """Return products whose latest record has a 'no_minimum' or 'below_minimum' violation."""
    output_columns = [
        "product_id",
        "account_id",
        "offer_id",
        "fetched_at",
        "min_price",
        "price",
    ]
    items = (
        filter_valid(records)
        .filter("product_id IS NOT NULL")
        .select(*output_columns, "response_id", "item_no")
    )
    violation_sql = """
        CASE WHEN min_price IS NULL OR min_price <= 0 THEN 'no_minimum'
             WHEN price < min_price THEN 'below_minimum' END AS problem"""
    latest = last_per_key(items, ["product_id"], ITEM_ORDER).selectExpr(
        *output_columns, violation_sql
    )
    shortfall_sql = "CAST(if(problem = 'below_minimum', min_price - price, NULL) AS decimal(18,2)) AS shortfall"
    return latest.filter("problem IS NOT NULL").selectExpr("*", shortfall_sql)


@entry_point
def min_price_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that are priced below their minimum price or have no minimum set."""
    return min_price_violations(load_price_items(spark, data_dir))
