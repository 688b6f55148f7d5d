"""Read and classify API responses, and extract their items."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.functions.json_values import (
    is_valid,
    parse_json_document,
    get_json_value,
)
from stallbook.operators.validation import (
    NO_ITEMS,
    first_match_sql,
    with_error,
    with_pushdown_barrier,
)
from stallbook.runtime import ensure_parallelism
from stallbook.schemas import API_RESPONSES
from stallbook.sources.tables import read_table

# JSON path to the item array in each endpoint's response body.
ITEM_PATHS = {
    "campaign_list": "$",
    "ad_stats": "$",
    "search_texts": "$.data.items",
    "prices_before": "$.items",
    "prices_after": "$.items",
}
PRICE_ENDPOINTS = ("prices_before", "prices_after")

# HTTP 200, or 204 from the price API. The status is null if no response was received.
IS_SUCCESS_STATUS = (
    f"(status <=> 200 OR (status <=> 204 AND endpoint IN {PRICE_ENDPOINTS}))"
)

# Columns that sort items in arrival order.
ITEM_ORDER = ("fetched_at", "response_id", "item_no")


def filter_by_endpoints(responses: DataFrame, *endpoints: str) -> DataFrame:
    return responses.filter(col("endpoint").isin(*endpoints))


def read_responses(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read responses for the given endpoints, with enough partitions to parse them on all cores."""
    return ensure_parallelism(
        filter_by_endpoints(read_table(spark, data_dir, API_RESPONSES), *endpoints)
    )


def read_response_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read responses from UTF-8 JSON Lines files.

    ``body`` is stored as a string, so a malformed body doesn't affect other lines. A truncated line has
    no response ID and is returned as a row of nulls.
    """
    return spark.read.schema(API_RESPONSES.ddl).json(list(folders))


def classify_responses(
    responses: DataFrame,
    item_type: str = "boolean",
    endpoints: Iterable[str] = tuple(ITEM_PATHS),
) -> DataFrame:
    """Parse each response body once and add ``document``, ``items`` and ``outcome`` columns.

    The outcome is 'bad_status', 'malformed', 'wrong_shape' or 'usable'; only usable responses have items.
    Items that don't match ``item_type`` become null, so the default type is sufficient for counting them.
    """
    # Duplicate keys within an object are valid JSON; the last value is used.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    when_clauses = " ".join(
        f"WHEN endpoint = '{name}' THEN {get_json_value('document', ITEM_PATHS[name], f'array<{item_type}>')}"
        for name in endpoints
    )
    is_malformed = f"NOT {is_valid('document')}"
    outcome = first_match_sql(
        {
            "bad_status": f"NOT {IS_SUCCESS_STATUS}",
            "malformed": is_malformed,
            "wrong_shape": "items IS NULL",
            "usable": "true",
        }
    )
    parsed = responses.selectExpr(
        "*", f"if({IS_SUCCESS_STATUS}, {parse_json_document('body')}, NULL) AS document"
    )
    with_items = parsed.selectExpr(
        "*", f"CASE WHEN {is_malformed} THEN NULL {when_clauses} END AS items"
    )
    return with_pushdown_barrier(with_items, "outcome", expr(outcome))


def explode_items(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per ``item``, with a 1-based ``item_no``. A response without items yields one null item."""
    exploded = responses.selectExpr(
        *keep_columns, "outcome", "posexplode_outer(items) AS (place, item)"
    )
    return exploded.selectExpr(*keep_columns, "outcome", "place + 1 AS item_no", "item")


def parse_and_validate_items(
    items: DataFrame, column_exprs: Mapping[str, str], checks: Mapping[str, str]
) -> DataFrame:
    """Parse each ``item`` with the SQL in ``column_exprs`` and set ``error`` to the first failed check.

    For a response without items, the error on its placeholder row states why there are none.
    """
    no_items_error = f"if(outcome = 'usable', '{NO_ITEMS}', outcome)"
    parsed = items.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    error = f"if(item_no IS NULL, {no_items_error}, {first_match_sql(checks)})"
    return with_error(parsed, error, list(column_exprs)).drop("item")


def distinct_items(records: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and deduplicate, excluding placeholder rows for responses without items."""
    return records.filter("item_no IS NOT NULL").select(*columns).distinct()


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per response, with its outcome and, if usable, its item count."""
    outcomes = classify_responses(responses).selectExpr(
        "response_id",
        "endpoint",
        "fetched_at",
        "status",
        "outcome",
        "array_size(items) AS item_count",
    )
    return outcomes.distinct()
