"""Plain Python reference implementations that parse pages and workbooks one at a time with the standard library."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import groupby, takewhile
from operator import itemgetter
from xml.dom import minidom
from zipfile import ZipFile

from stallbook import schemas
from stallbook.schemas import Table
from stallbook.sources.layout import ROW_CLASSES
from tests.support.compare import table_records

VOID_ELEMENTS = {"br", "img", "input", "meta"}


@dataclass
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def classes(self) -> set[str]:
        return set(self.attributes.get("class", "").split())

    def find_all(self, name: str | None = None) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                if name in (None, child.name):
                    yield child
                yield from child.find_all(name)

    def pieces(self) -> Iterator[str | None]:
        """Yield text nodes, with None marking each line break."""
        line_break = [None] if self.name in ("br", "div", "p") else []
        yield from line_break
        for child in self.children if self.name not in ("script", "style") else []:
            yield from child.pieces() if isinstance(child, Element) else [child]
        yield from line_break

    def joined_text(self) -> str:
        return "".join(fragment.strip() for fragment in self.pieces() if fragment)

    def rendered_text(self) -> str:
        runs = groupby(self.pieces(), lambda fragment: fragment is not None)
        lines = (
            re.sub(r"[ \t\n\f\r]+", " ", "".join(run)).strip(" ")
            for is_text, run in runs
            if is_text
        )
        return "\n".join(filter(None, lines)).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs) -> None:
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag) -> None:
        if any(element.name == tag for element in self.open):
            while self.open.pop().name != tag:
                pass

    def handle_data(self, data) -> None:
        siblings = self.open[-1].children
        siblings.append(
            siblings.pop() + data
            if siblings and isinstance(siblings[-1], str)
            else data
        )

    def handle_comment(self, data) -> None:
        self.open[-1].children.append(Element("comment"))


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def moscow_day(utc_time: datetime) -> date:
    return (utc_time + timedelta(hours=3)).date()


def captures(data_dir: str, table: Table) -> list[dict]:
    """Return the table's captures, deduplicated by ID and sorted by fetch time."""
    rows_by_id = {row[table.key[0]]: row for row in table_records(data_dir, table)}
    return sorted(rows_by_id.values(), key=itemgetter("fetched_at", table.key[0]))


def group_rows(rows: Iterable[dict], *columns: str) -> dict:
    groups: dict = {}
    for row in rows:
        groups.setdefault(itemgetter(*columns)(row), []).append(row)
    return groups


def filter_valid(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if not row["error"]]


def dedup_keep_last(rows: Iterable[dict], key_columns: Sequence[str]) -> list[dict]:
    return [group[-1] for group in group_rows(rows, *key_columns).values()]


def dedup_keep_first(rows: Iterable[dict], key_columns: Sequence[str]) -> list[dict]:
    return [group[0] for group in group_rows(rows, *key_columns).values()]


def truncate_at_first_error(
    rows: Iterable[dict], is_fatal: Callable[[dict], bool]
) -> list[dict]:
    pages = group_rows(rows, "page_id").values()
    return [
        row for page in pages for row in takewhile(lambda row: not is_fatal(row), page)
    ]


def _try_parse(parser: Callable, *args):
    try:
        return parser(*args)
    except (TypeError, ValueError, IndexError):
        return None


def _first_failure(**checks: bool) -> str | None:
    return next((name for name, failed in checks.items() if failed), None)


@cache
def position_cells(data_dir: str) -> list[dict]:
    rows = []
    for page in captures(data_dir, schemas.POSITION_PAGES):
        row_elements = [
            row
            for row in parse_html(page["html"]).find_all("tr")
            if row.classes >= set(ROW_CLASSES)
        ]
        for row_no, row in enumerate(row_elements, 1):
            rows.append(
                {
                    **page,
                    "row_no": row_no,
                    "cells": [td.rendered_text() for td in row.find_all("td")],
                }
            )
    return rows


def position_rows(data_dir: str) -> list[dict]:
    aliases = {
        row["raw_name"]: row["alias"]
        for row in table_records(data_dir, schemas.SELLER_ALIASES)
    }

    def parse_decimal(text: str) -> float:
        return float(re.search("[0-9,]+", text)[0].replace(",", "."))

    def parse_revenue(cells: list[str]) -> int:
        return int("".join(re.search(r"([0-9\s]+)₽", cells[2])[1].split()))

    rows = []
    for row in position_cells(data_dir):
        cells = row["cells"]
        if len(cells) == 1 or not any(cells):
            continue
        position, seller_name, *_ = [*cells[0].split("\n"), None]
        values = {
            "position": (
                int(position)
                if re.fullmatch("[0-9]+", position) and int(position) < 2**31
                else None
            ),
            "share": _try_parse(parse_decimal, cells[1]),
            "revenue": _try_parse(parse_revenue, cells),
            "speed": _try_parse(parse_decimal, cells[-1]),
        }
        parse_failures = {
            f"bad_{column}": value is None for column, value in values.items()
        }
        error = _first_failure(
            short_row=len(cells) == 2, no_seller=seller_name is None, **parse_failures
        )
        values["seller"] = seller_name and aliases.get(seller_name, seller_name).upper()
        day = moscow_day(row["fetched_at"]) - timedelta(days=1)
        rows.append(
            {
                **row,
                **(dict.fromkeys(values) if error else values),
                "day": day,
                "error": error,
            }
        )
    return rows


def listed_categories(data_dir: str) -> dict[str, str | None]:
    tree = table_records(data_dir, schemas.CATEGORY_TREE)
    names_by_id = {node["category_id"]: node["category"] for node in tree}
    return {
        leaf: names_by_id.get(leaf)
        for node in tree
        for leaf in node["leaf_ids"] or []
        if leaf is not None
    }


def named_position_rows(data_dir: str) -> list[dict]:
    names_by_id = listed_categories(data_dir)
    rows = [
        {**row, "category": names_by_id.get(row["category_id"])}
        for row in position_rows(data_dir)
    ]
    return [row for row in rows if row["category"] is not None]


def _parse_offer(row: Element) -> dict:
    def find_text(marker: str) -> str | None:
        matches = (
            element
            for element in row.find_all()
            if element.attributes.get("data-e2e") == marker
        )
        return next(map(Element.joined_text, matches), None)

    def parse_price(text: str) -> int | None:
        value = int(re.sub("[^0-9-]", "", text))
        return value if -(2**63) <= value < 2**63 else None

    sku = find_text("offer-id")
    price_texts = [find_text("price-cell"), find_text("showcase-cell")]
    price, display_price = (_try_parse(parse_price, text) for text in price_texts)
    hrefs = [
        link.attributes["href"]
        for link in row.find_all("a")
        if "href" in link.attributes
    ]
    link = next((href for href in hrefs if "market.example/product" in href), None)
    error = _first_failure(
        missing_price=None in price_texts,
        bad_price=None in (price, display_price),
        zero_price=price == 0,
        missing_sku=sku is None,
    )
    return {
        "sku_seller": sku,
        "price_text": price_texts[0],
        "display_text": price_texts[1],
        "hrefs": hrefs,
        "my_price": None if error else price,
        "price_in_display": None if error else display_price,
        "cofinancing": None if error else round((price - display_price) / price, 4),
        "link": f"https:{link}" if link and link.startswith("//") else link,
        "error": error,
    }


@cache
def offer_rows(data_dir: str) -> list[dict]:
    rows = []
    for page in captures(data_dir, schemas.OFFER_PAGES):
        row_elements = [
            tr
            for tr in parse_html(page["html"]).find_all("tr")
            if "data-e2e-row-offer-id" in tr.attributes
        ]
        day = moscow_day(page["fetched_at"])
        rows += [
            {**page, **_parse_offer(row), "row_no": row_no, "day": day}
            for row_no, row in enumerate(row_elements, 1)
        ]
    return rows


def run_outcomes(data_dir: str) -> list[tuple]:
    rows_by_page = group_rows(offer_rows(data_dir), "page_id")
    latest_pages = dedup_keep_last(
        captures(data_dir, schemas.OFFER_PAGES), ["run_id", "page_no"]
    )
    outcomes = []
    for run_id, pages in group_rows(latest_pages, "run_id").items():
        errors_by_page = {
            page["page_no"]: [
                row["error"] for row in rows_by_page.get(page["page_id"], [])
            ]
            for page in pages
        }
        failed_pages = sorted(
            page_no
            for page_no, errors in errors_by_page.items()
            if "missing_price" in errors
        )
        empty_count = sum(not errors for errors in errors_by_page.values())
        outcomes.append(
            (
                run_id,
                len(pages) - len(failed_pages),
                len(failed_pages),
                empty_count,
                failed_pages,
            )
        )
    return outcomes


def _read_first_sheet(content: bytes) -> dict[int, dict[str, str | float]]:
    archive = ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == rel_id
    )
    string_table = [
        extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "": float,
        "s": lambda index: string_table[int(index)],
        "b": lambda flag: "boolean",
        "inlineStr": str,
    }
    sheet: dict = {}
    for cell in read_elements(
        target[1:] if target.startswith("/") else f"xl/{target}", "c"
    ):
        column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        if raw_value := extract_text(cell, "v") or extract_text(cell, "t"):
            sheet.setdefault(int(row_no), {})[column] = parsers[cell.getAttribute("t")](
                raw_value
            )
    return sheet
