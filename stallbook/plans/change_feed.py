"""Change feed that previews a search load without applying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from stallbook.catalog import entry_point
from stallbook.plans.loads import SEARCH
from stallbook.schemas import SEARCH_HISTORY, SEARCH_METRICS, Table
from stallbook.sinks.store import Store, collect_distinct_days
from stallbook.sources.search_items import load_latest_search_items, report_day
from stallbook.sources.tables import read_table

SEARCH_CHANGES = Table(
    "search_changes",
    f"{SEARCH_HISTORY.ddl}, action string, changed_metrics array<string>",
)


def search_changes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the new ('insert') and changed ('update') rows of a batch with unique keys. Comparison is null-safe."""
    stored = history.select(
        *SEARCH_HISTORY.key, struct(*SEARCH_METRICS).alias("stored")
    )
    changed_metrics_sql = ", ".join(
        f"if(stored IS NULL OR {name} <=> stored.{name}, NULL, '{name}')"
        for name in SEARCH_METRICS
    )
    changes = batch.join(stored, list(SEARCH_HISTORY.key), "left").selectExpr(
        *SEARCH_HISTORY.columns,
        "if(stored IS NULL, 'insert', 'update') AS action",
        f"array_compact(array({changed_metrics_sql})) AS changed_metrics",
    )
    return changes.filter("action = 'insert' OR size(changed_metrics) > 0")


@entry_point
def search_upsert_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that a search load would insert or update. The history table is not modified."""
    SEARCH.check(spark, data_dir)
    days = collect_distinct_days(
        SEARCH.scan(spark, data_dir).withColumn("day", report_day())
    )
    history = read_table(spark, data_dir, SEARCH_HISTORY).filter(col("day").isin(days))
    batch = load_latest_search_items(spark, data_dir, *SEARCH_METRICS)
    return Store(spark, output_dir).publish(
        SEARCH_CHANGES, search_changes(history, batch)
    )
