"""Parse saved price list pages into the seller's price and storefront price for each offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, posexplode_outer, transform

from stallbook.catalog import entry_point
from stallbook.functions import markup
from stallbook.functions.clock import to_business_date
from stallbook.functions.numbers import cofinancing_ratio, parse_digits, parse_price
from stallbook.functions.text import absolute_url, first_containing
from stallbook.operators.validation import NO_ITEMS, first_match_sql, with_error
from stallbook.schemas import OFFER_HISTORY, OFFER_PAGES
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.sources.tables import read_raw_table

# Errors that leave a row without usable prices.
PRICE_ERRORS = ("missing_price", "bad_price", "zero_price")
IS_PRICE_MISSING = "price_text IS NULL OR display_text IS NULL"


def extract_offer_rows(
    pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract one row of text fields and links per offer. A page without offers yields one row with those null."""
    page_columns = [name for name in pages.columns if name != "html"]
    row_selector = markup.selector("tr", markup.has_attribute(layout.row_attribute))
    offers = markup.extract_table_elements(markup.tokenize(col("html")), row_selector)
    row_html = col("row_html")
    markers = (layout.sku_marker, layout.price_marker, layout.display_marker)
    conditions = [
        markup.attribute_equals(layout.marker_attribute, marker) for marker in markers
    ]
    elements = [
        markup.first_element(row_html, markup.selector(markup.ANY_TAG_NAME, cond))
        for cond in conditions
    ]
    rows = (
        pages.select(*page_columns, posexplode_outer(offers).alias("place", "row_html"))
        .withColumn("hrefs", markup.attribute_values(row_html, "a", "href"))
        .withColumn("texts", transform(array(*elements), markup.joined_text))
    )
    text_exprs = [
        "texts[0] AS sku_seller",
        "texts[1] AS price_text",
        "texts[2] AS display_text",
    ]
    return rows.selectExpr(*page_columns, "place + 1 AS row_no", *text_exprs, "hrefs")


def parse_offer_rows(rows: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse and validate offer rows. Invalid rows keep their SKU and link for manual lookup."""
    parsed = rows.withColumns(
        {
            "my_price": parse_price(col("price_text")),
            "price_in_display": parse_price(col("display_text")),
            "day": to_business_date(col("fetched_at")),
            "link": absolute_url(first_containing(col("hrefs"), layout.product_link)),
        }
    )
    error = first_match_sql(
        {
            NO_ITEMS: "row_no IS NULL",
            "missing_price": IS_PRICE_MISSING,
            "bad_price": "my_price IS NULL OR price_in_display IS NULL",
            "zero_price": "my_price = 0",
            "missing_sku": "sku_seller IS NULL",
        }
    )
    return (
        with_error(parsed, error, ["my_price", "price_in_display"])
        .withColumn(
            "cofinancing", cofinancing_ratio(col("my_price"), col("price_in_display"))
        )
        .drop("hrefs")
    )


def read_offers(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    return parse_offer_rows(extract_offer_rows(pages, layout), layout)


def max_page_number(html: Column, layout: PageLayout = DEFAULT_LAYOUT) -> Column:
    """Return the highest page number in the first pagination block, or null if there is none."""
    pagination_selector = markup.selector(
        "div", markup.has_class(layout.pagination_class)
    )
    block = markup.first_element(markup.tokenize(html), pagination_selector)
    titles = markup.attribute_values(block, "button", "title")
    return array_max(transform(titles, lambda title: parse_digits(title, "int")))


def _distinct_rows(rows: DataFrame, *columns: str) -> DataFrame:
    return (
        rows.filter("row_no IS NOT NULL")
        .select("page_id", "row_no", *columns)
        .distinct()
    )


@entry_point
def offer_row_extract(
    spark: SparkSession, data_dir: str, *, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the SKU, raw price text and links of every offer on every saved page."""
    rows = extract_offer_rows(read_raw_table(spark, data_dir, OFFER_PAGES), layout)
    return _distinct_rows(rows, "sku_seller", "price_text", "display_text", "hrefs")


@entry_point
def offer_price_parse(
    spark: SparkSession, data_dir: str, *, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each offer's prices, co-financing ratio and product link, with an error code on invalid rows."""
    records = read_offers(read_raw_table(spark, data_dir, OFFER_PAGES), layout)
    return _distinct_rows(records, *OFFER_HISTORY.columns, "error")
