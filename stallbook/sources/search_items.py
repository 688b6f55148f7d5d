"""Parse search reports: the previous day's metrics per SKU and keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.catalog import entry_point
from stallbook.functions.clock import to_business_date
from stallbook.functions.json_values import is_type_mismatch, object_type, strict_cast
from stallbook.operators.keyed import last_per_key
from stallbook.operators.validation import filter_valid
from stallbook.schemas import SEARCH_HISTORY
from stallbook.sources.responses import (
    ITEM_ORDER,
    classify_responses,
    distinct_items,
    explode_items,
    parse_and_validate_items,
    filter_by_endpoints,
    read_responses,
)

# Maps each stored metric to the JSON object whose 'current' field holds its value.
METRIC_KEYS = {
    "frequency": "frequency",
    "rank": "avgPosition",
    "clicks": "openCard",
    "baskets": "addToCart",
    "orders": "orders",
    "visibility_in_search": "visibility",
}
# Conversion metric used to select the top keywords. It isn't stored, and an invalid value doesn't reject the row.
CONVERSION_KEY = "openToCart"


def report_day() -> Column:
    """Return the business date a search report covers: the day before it was fetched."""
    return to_business_date(col("fetched_at"), days_back=1)


def _current_value_sql(key: str) -> str:
    return f"try_variant_get(item.{key}, '$.current')"


def _metric_sql(key: str, data_type: str) -> str:
    """Build SQL for a metric: 0 if the object or its 'current' field is absent, null if either is null or mistyped."""
    return f"""
        CASE WHEN {_current_value_sql(key)} IS NOT NULL THEN {strict_cast(_current_value_sql(key), data_type)}
             WHEN item.{key} IS NULL OR schema_of_variant(item.{key}) LIKE 'OBJECT%' THEN 0 END"""


def read_search_items(responses: DataFrame) -> DataFrame:
    """Parse and validate search report items. ``asked_skus`` is set only on the first row of each response."""
    reports = classify_responses(
        filter_by_endpoints(responses, "search_texts"),
        object_type("nmId", "text", CONVERSION_KEY, *METRIC_KEYS.values()),
        ["search_texts"],
    ).withColumn("day", report_day())
    metadata_columns = (
        "response_id",
        "account_id",
        "run_id",
        "request_no",
        "attempt",
        "status",
        "fetched_at",
        "asked_skus",
    )
    items = explode_items(reports, *metadata_columns, "day")
    column_exprs = {
        "sku": strict_cast("item.nmId", "bigint"),
        "keyword": strict_cast("item.text", "string"),
        "open_to_cart": _metric_sql(CONVERSION_KEY, "double"),
        **{
            name: _metric_sql(key, SEARCH_HISTORY.types[name])
            for name, key in METRIC_KEYS.items()
        },
    }
    checks = {
        "bad_key": "sku IS NULL OR keyword IS NULL",
        "bad_metric": " OR ".join(
            is_type_mismatch(_current_value_sql(key), name)
            for name, key in METRIC_KEYS.items()
        ),
    }
    return parse_and_validate_items(
        items.withColumn("asked_skus", expr("if(item_no > 1, NULL, asked_skus)")),
        column_exprs,
        checks,
    )


def load_latest_search_items(
    spark: SparkSession, data_dir: str, *value_columns: str
) -> DataFrame:
    """Load the key and ``value_columns`` of the latest valid item for each SKU, keyword and day."""
    items = filter_valid(
        read_search_items(read_responses(spark, data_dir, "search_texts"))
    )
    projected = items.select(*SEARCH_HISTORY.key, *value_columns, *ITEM_ORDER)
    return last_per_key(projected, SEARCH_HISTORY.key, ITEM_ORDER).drop(*ITEM_ORDER)


@entry_point
def search_item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every search report item as a typed row, with an error code on invalid rows."""
    records = read_search_items(read_responses(spark, data_dir, "search_texts"))
    return distinct_items(
        records, "response_id", "item_no", *SEARCH_HISTORY.columns, "error"
    )
