"""HTML selectors for saved pages. Marketplaces rename them occasionally, so every job takes them as a parameter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# The CSS classes that identify a seller's row in a ranking table.
ROW_CLASSES = ("table-row-module_row_tR-2M", "table-row-module_hoverable_1BGOb")


@dataclass(frozen=True)
class PageLayout:
    """The attributes, class and link text of a price list page, and the row classes of a ranking page."""

    row_attribute: str = "data-e2e-row-offer-id"
    marker_attribute: str = "data-e2e"
    sku_marker: str = "offer-id"
    price_marker: str = "price-cell"
    display_marker: str = "showcase-cell"
    pagination_class: str = "___pages___n7lSe"
    product_link: str = "market.example/product"
    ranking_row_classes: Sequence[str] = ROW_CLASSES


DEFAULT_LAYOUT = PageLayout()
