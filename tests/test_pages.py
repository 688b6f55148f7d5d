"""Compare the HTML parsers with a plain Python reference that parses one saved page at a time."""

from __future__ import annotations

import re

from stallbook import schemas
from stallbook.plans import strict
from stallbook.sources.layout import PageLayout
from stallbook.sources.offer_pages import offer_price_parse, read_offers
from stallbook.sources.position_pages import position_row_parse
from tests.support import naive
from tests.support.builders import timestamp_at, make_df, offer_html, write_tables
from tests.support.compare import assert_rows


def test_parsers_match_reference_on_sample_pages(spark, sample_dir):
    assert_rows(position_row_parse(spark, sample_dir), naive.position_rows(sample_dir))
    assert_rows(offer_price_parse(spark, sample_dir), naive.offer_rows(sample_dir))


def test_read_offers_with_custom_layout(spark):
    layout = PageLayout("data-row", "id", "sku", "mine", "shown", product_link="/item/")
    html = '<tr data-row><td id="sku">A</td><td id="mine">1000</td><td id="shown">850<a href="/item/1"></a></td></tr>'
    offers_df = read_offers(
        make_df(spark, schemas.OFFER_PAGES, [(1, 1, 1, 1, timestamp_at(9), html)]),
        layout,
    )
    assert_rows(
        offers_df.select("sku_seller", "cofinancing", "link"), [("A", 0.15, "/item/1")]
    )


def test_strict_parsing_reports_first_error_and_dropped_rows(spark, tmp_path, store):
    offers = [
        (None, "5", "5"),
        ("A", "5", "5"),
        ("B", "0", "5"),
        ("C", "5", "5"),
        ("D", None, "5"),
    ]
    page = (
        7,
        1,
        1,
        1,
        timestamp_at(9),
        "".join(offer_html(*offer) for offer in offers),
    )
    parsed_df = strict.offers_until_first_error(
        spark, write_tables(tmp_path, offer_pages=[page, page]), store.root
    )
    assert_rows(parsed_df.select("sku_seller"), [("A",)])
    assert_rows(store[strict.OFFER_PAGE_STOPS].read(), [(7, 3, "zero_price", 3, 1)])
