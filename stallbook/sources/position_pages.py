"""Parse saved competitor rankings: the previous day's position, share, revenue and sales velocity per seller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    substring_index,
    transform,
    try_element_at,
    upper,
)

from stallbook.catalog import entry_point
from stallbook.functions.clock import to_business_date
from stallbook.functions.markup import (
    has_class,
    rendered_text,
    selector,
    extract_table_elements,
    tokenize,
)
from stallbook.functions.numbers import parse_decimal_comma, parse_digits, parse_revenue
from stallbook.functions.text import get_line
from stallbook.operators.validation import (
    first_match_sql,
    with_error,
    with_pushdown_barrier,
)
from stallbook.schemas import POSITION_PAGES, SELLER_ALIASES
from stallbook.sources.layout import DEFAULT_LAYOUT, ROW_CLASSES, PageLayout
from stallbook.sources.tables import read_raw_table, read_table

# Columns that sort page rows in arrival order.
ROW_ORDER = ("fetched_at", "page_id", "row_no")

# Error code for an otherwise valid row whose category has no name in the category tree.
UNNAMED_CATEGORY = "unnamed_category"

_VALUE_COLUMNS = ("position", "seller", "share", "revenue", "speed")


def ranking_day() -> Column:
    """Return the business date a ranking covers: the day before it was fetched."""
    return to_business_date(col("fetched_at"), days_back=1)


def extract_table_cells(
    pages: DataFrame, row_classes: Sequence[str] = ROW_CLASSES
) -> DataFrame:
    """Return one row per HTML table row that has all ``row_classes``, with its rendered text in ``cells``."""
    page_columns = [name for name in pages.columns if name != "html"]
    table_rows = extract_table_elements(
        tokenize(col("html")), selector("tr", *map(has_class, row_classes))
    )
    cells = transform(
        extract_table_elements(col("row_html"), selector("td")), rendered_text
    )
    rows = pages.select(
        *page_columns, posexplode(table_rows).alias("place", "row_html")
    )
    return with_pushdown_barrier(rows, "cells", cells).selectExpr(
        *page_columns, "place + 1 AS row_no", "cells"
    )


def parse_position_rows(rows: DataFrame) -> DataFrame:
    """Parse and validate rows, keeping raw seller names. Blank and single-cell layout rows are dropped."""
    data_rows = rows.filter("size(cells) > 1 AND array_max(cells) <> ''")
    parsed = data_rows.withColumns(
        {
            "position": parse_digits(substring_index(get("cells", 0), "\n", 1), "int"),
            "seller": get_line(get("cells", 0), 2),
            "share": parse_decimal_comma(get("cells", 1)),
            "revenue": parse_revenue(get("cells", 2)),
            "speed": parse_decimal_comma(try_element_at("cells", lit(-1))),
        }
    )
    error = first_match_sql(
        {
            "short_row": "size(cells) = 2",
            "no_seller": "seller IS NULL",
            "bad_position": "position IS NULL",
            "bad_share": "share IS NULL",
            "bad_revenue": "revenue IS NULL",
            "bad_speed": "speed IS NULL",
        }
    )
    return with_error(parsed, error, _VALUE_COLUMNS).drop("cells")


def normalise_sellers(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each seller name with its alias where there is an exact match, then upper-case all names."""
    aliased = rows.join(
        aliases.selectExpr("raw_name AS seller", "alias"), "seller", "left"
    )
    return aliased.withColumn("seller", upper(coalesce("alias", "seller"))).drop(
        "alias"
    )


def listed_categories(tree: DataFrame) -> DataFrame:
    """Return the distinct leaf categories listed for loading, with their names where available."""
    leaves = tree.selectExpr("explode(leaf_ids) AS category_id").dropna().distinct()
    return leaves.join(tree.select("category_id", "category"), "category_id", "left")


def read_positions(
    pages: DataFrame,
    aliases: DataFrame,
    tree: DataFrame,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Parse and validate the ranking pages of the listed categories. Other pages are skipped."""
    cells = extract_table_cells(
        pages.join(listed_categories(tree), "category_id"), layout.ranking_row_classes
    )
    error = expr(f"coalesce(error, if(category IS NULL, '{UNNAMED_CATEGORY}', NULL))")
    return normalise_sellers(parse_position_rows(cells), aliases).withColumns(
        {"day": ranking_day(), "error": error}
    )


@entry_point
def position_cell_extract(
    spark: SparkSession, data_dir: str, *, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the cell text of every competitor row in every saved ranking."""
    rows = extract_table_cells(
        read_raw_table(spark, data_dir, POSITION_PAGES), layout.ranking_row_classes
    )
    return rows.select("page_id", "row_no", "category_id", "cells").distinct()


@entry_point
def position_row_parse(
    spark: SparkSession, data_dir: str, *, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse competitor rows into typed metrics and normalised seller names, with an error code on invalid rows."""
    rows = extract_table_cells(
        read_raw_table(spark, data_dir, POSITION_PAGES), layout.ranking_row_classes
    )
    normalised = normalise_sellers(
        parse_position_rows(rows), read_table(spark, data_dir, SELLER_ALIASES)
    )
    return normalised.select("page_id", "row_no", *_VALUE_COLUMNS, "error").distinct()
