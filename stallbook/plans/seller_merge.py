"""Restate the ranking history with one canonical name for each renamed competitor."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from stallbook.catalog import entry_point
from stallbook.operators.graph import connected_components
from stallbook.operators.keyed import first_per_key
from stallbook.reports.competitors import alias_candidates
from stallbook.runtime import materialize_to_parquet
from stallbook.schemas import POSITION_HISTORY, SELLER_ALIASES
from stallbook.sinks.store import Store
from stallbook.sources.tables import check_schemas, read_table

RESTATED_POSITIONS = replace(
    POSITION_HISTORY,
    name="restated_positions",
    ddl=f"{POSITION_HISTORY.ddl}, stored_seller string",
)
DISPLACED_POSITIONS = replace(
    RESTATED_POSITIONS,
    name="displaced_positions",
    key=("stored_seller", "day", "category"),
)
MERGED_ALIASES = replace(SELLER_ALIASES, name="merged_seller_aliases")


def detect_seller_renames(history: DataFrame) -> DataFrame:
    """Map each former seller name (``raw_name``) to the competitor's canonical name (``alias``).

    Two names are linked if they are near-duplicates, share a category and never appear in the same ranking. In
    each connected component, the most recently seen name is canonical; ties go to the name that sorts first.
    """
    edges = alias_candidates(history).filter(
        "shared_categories > 0 AND listed_together = 0"
    )
    components = connected_components(
        materialize_to_parquet(edges.select("seller_a", "seller_b"))
    )
    members = components.union(
        components.selectExpr("component", "component").distinct()
    ).toDF("seller", "competitor")
    last_seen = materialize_to_parquet(
        members.join(history.groupBy("seller").agg(F.max("day").alias("day")), "seller")
    )
    canonical_names = last_seen.groupBy("competitor").agg(
        expr("min((-unix_date(day), seller)).seller AS alias")
    )
    renamed = last_seen.join(
        materialize_to_parquet(canonical_names), "competitor"
    ).filter("seller <> alias")
    return renamed.selectExpr("seller AS raw_name", "alias")


def restate_seller_names(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``seller`` with its canonical name, keeping the original in ``stored_seller``."""
    joined = history.join(aliases, col("seller") == col("raw_name"), "left")
    restated = joined.withColumns(
        {"stored_seller": col("seller"), "seller": coalesce("alias", "seller")}
    )
    return restated.select(*RESTATED_POSITIONS.columns)


@entry_point
def seller_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the name variants of renamed competitors, and write the restated rankings and the aliases for later loads.

    If two variants appear in the same ranking, the higher-ranked row is kept and the other goes to a side table.
    No values are summed, and the history table is not modified.
    """
    check_schemas(spark, data_dir, POSITION_HISTORY)
    store = Store(spark, output_dir)
    history = read_table(spark, data_dir, POSITION_HISTORY)
    restated = restate_seller_names(
        history, store.publish(MERGED_ALIASES, detect_seller_renames(history))
    )
    deduped = store.publish(
        RESTATED_POSITIONS,
        first_per_key(restated, POSITION_HISTORY.key, ["position", "stored_seller"]),
    )
    store[DISPLACED_POSITIONS].replace(
        restated.join(deduped, list(DISPLACED_POSITIONS.key), "left_anti")
    )
    return deduped
