"""Schema definitions for all input tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table's name, schema (as Spark DDL) and storage layout.

    ``key`` identifies a row. ``order`` sorts the versions of a key, oldest first. ``partition`` names the
    date column that partitions the stored table. A ``shared`` table is one to which several jobs append
    concurrently, using disjoint keys. ``provenance`` declares additional columns that exist only in
    storage, where they order the versions of a key.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    partition: str | None = None
    file_format: str = "parquet"
    shared: bool = False
    provenance: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in re.split(r",\s+", self.ddl))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def ordered_by(self, ddl: str) -> Table:
        """Return a copy of this table with extra provenance columns that order the versions of a key."""
        return replace(
            self,
            ddl=f"{self.ddl}, {ddl}",
            order=tuple(Table(self.name, ddl).columns),
            provenance=None,
        )

    @property
    def written(self) -> Table:
        """The table definition as stored, including its ``provenance`` columns."""
        return self.ordered_by(self.provenance) if self.provenance else self


# Raw captures. fetched_at is UTC. Rows with the same key are exact duplicates.
API_RESPONSES = Table(
    "api_responses",
    "response_id bigint, account_id bigint, run_id bigint, endpoint string, request_no int, attempt int, "
    "fetched_at timestamp_ntz, status int, asked_skus array<bigint>, body string",
    key=("response_id",),
)
RATING_WORKBOOKS = Table(
    "rating_workbooks",
    "file_id bigint, account_id bigint, fetched_at timestamp_ntz, content binary",
    key=("file_id",),
)
POSITION_PAGES = Table(
    "position_pages",
    "page_id bigint, category_id string, fetched_at timestamp_ntz, html string",
    key=("page_id",),
)
OFFER_PAGES = Table(
    "offer_pages",
    "page_id bigint, account_id bigint, run_id bigint, page_no int, fetched_at timestamp_ntz, html string",
    key=("page_id",),
)

# Lookup tables.
SKU_CATALOG = Table(
    "sku_catalog", "sku string, account_id bigint, title string, size_label string"
)
SELLER_ALIASES = Table(
    "seller_aliases", "raw_name string, alias string", key=("raw_name",)
)
CATEGORY_TREE = Table(
    "category_tree",
    "category_id string, parent_id string, category string, leaf_ids array<string>",
    key=("category_id",),
)

# Tables maintained by the load jobs. api_received_at is business (Moscow) time.
AD_LEDGER = Table(
    "ad_ledger",
    "day date, api_received_at timestamp_ntz, views bigint, clicks bigint, campaign_id bigint, "
    "spent decimal(18,2), baskets bigint, orders bigint, revenue decimal(18,2)",
    key=("api_received_at", "campaign_id"),
    partition="day",
)
SEARCH_HISTORY = Table(
    "search_history",
    "sku bigint, keyword string, day date, frequency bigint, rank double, clicks bigint, baskets bigint, "
    "orders bigint, visibility_in_search double",
    key=("sku", "keyword", "day"),
    partition="day",
    provenance="fetched_at timestamp_ntz, response_id bigint, item_no int",
)
RATING_HISTORY = Table(
    "rating_history",
    "sku string, reviews_qty bigint, rating double, day date",
    key=("day", "sku"),
    partition="day",
    provenance="fetched_at timestamp_ntz, file_id bigint, row_no int",
)
POSITION_HISTORY = Table(
    "position_history",
    "share double, revenue bigint, speed double, day date, seller string, category string, position int",
    key=("seller", "day", "category"),
    partition="day",
)
OFFER_HISTORY = Table(
    "offer_history",
    "sku_seller string, my_price bigint, price_in_display bigint, cofinancing double, day date, link string",
    key=("sku_seller", "day"),
    partition="day",
    provenance="fetched_at timestamp_ntz, page_id bigint, row_no int",
)

# Daily metrics for long-tail search phrases. No load job writes this table.
SEARCH_TAIL = Table("search_tail", SEARCH_HISTORY.ddl, key=SEARCH_HISTORY.key)

AD_MEASURES = ("views", "clicks", "spent", "baskets", "orders", "revenue")
SEARCH_METRICS = (
    "frequency",
    "rank",
    "clicks",
    "baskets",
    "orders",
    "visibility_in_search",
)
