"""Parse the paginated price lists fetched before and after prices are resubmitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.catalog import entry_point
from stallbook.functions.json_values import (
    is_type_mismatch,
    object_type,
    strict_cast,
    get_json_value,
)
from stallbook.operators.keyed import first_per_key
from stallbook.sources.responses import (
    PRICE_ENDPOINTS,
    classify_responses,
    explode_items,
    parse_and_validate_items,
    filter_by_endpoints,
    read_responses,
)

# Items per page of the price API.
PAGE_SIZE = 1000

# Maps each column to its JSON path within an item and its data type.
PRICE_FIELDS = {
    "offer_id": ("offer_id", "string"),
    "product_id": ("product_id", "bigint"),
    "min_price": ("price.min_price", "decimal(18,2)"),
    "price": ("price.price", "decimal(18,2)"),
}
_ITEM_TYPE = f"struct<offer_id:variant,product_id:variant,price:{object_type('min_price', 'price')}>"
_PAGE_COLUMNS = ("run_id", "side", "page_no", "response_id", "account_id", "fetched_at")


def parse_price_pages(responses: DataFrame, item_type: str = _ITEM_TYPE) -> DataFrame:
    """Parse each price response into a page of its run's 'before' or 'after' snapshot, with the reported total."""
    pages = classify_responses(
        filter_by_endpoints(responses, *PRICE_ENDPOINTS), item_type, PRICE_ENDPOINTS
    )
    return pages.withColumns(
        {
            "side": expr("if(endpoint = 'prices_before', 'before', 'after')"),
            "page_no": col("request_no"),
            "total": expr(strict_cast(get_json_value("document", "$.total"), "bigint")),
        }
    ).select(*_PAGE_COLUMNS, "attempt", "outcome", "total", "items")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep the first usable response per page, plus one copy of each unusable response for quarantine."""
    keyed = pages.withColumn(
        "unusable_id", expr("if(outcome = 'usable', NULL, response_id)")
    )
    deduplicated = first_per_key(
        keyed, ["run_id", "side", "page_no", "unusable_id"], ["attempt", "response_id"]
    )
    return deduplicated.drop("unusable_id")


def explode_price_pages(pages: DataFrame) -> DataFrame:
    """Explode price pages into validated items. All four JSON keys are required, but their values may be null."""
    raw_fields = {name: f"item.{path}" for name, (path, _) in PRICE_FIELDS.items()}
    column_exprs = {
        name: strict_cast(raw_fields[name], data_type)
        for name, (_, data_type) in PRICE_FIELDS.items()
    }
    checks = {
        "missing_key": " OR ".join(f"{field} IS NULL" for field in raw_fields.values()),
        "bad_value": " OR ".join(
            is_type_mismatch(field, name) for name, field in raw_fields.items()
        ),
    }
    return parse_and_validate_items(
        explode_items(pages, *_PAGE_COLUMNS), column_exprs, checks
    )


def read_price_items(responses: DataFrame) -> DataFrame:
    """Parse and validate the items of deduplicated pages, so duplicate responses yield their items once."""
    return explode_price_pages(deduplicate_pages(parse_price_pages(responses)))


def load_price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_items(read_responses(spark, data_dir, *PRICE_ENDPOINTS))


@entry_point
def price_item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every product in both price snapshots as a typed row, with an error code on invalid rows."""
    items = load_price_items(spark, data_dir).filter("item_no IS NOT NULL")
    return items.select("run_id", "side", "page_no", "item_no", *PRICE_FIELDS, "error")
