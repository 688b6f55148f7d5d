"""Request payloads that a separate client sends to the marketplace APIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    date_format,
    date_sub,
    lit,
    struct,
    to_json,
)

from stallbook.functions.clock import API_DATE_FORMAT

# A search report contains the top N phrases per SKU, selected by one metric and sorted by another.
PHRASES_PER_SKU = 30
PHRASE_SELECTION_METRIC = "openToCart"
PHRASE_SORT_FIELD = "avgPosition"


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _two_day_period(end_date: Column) -> Column:
    start_date = date_sub(end_date, 1)
    return _named_struct(
        start=date_format(start_date, API_DATE_FORMAT),
        end=date_format(end_date, API_DATE_FORMAT),
    )


def comparison_periods(run_day: Column) -> tuple[Column, Column]:
    """Return the two-day period ending on ``run_day`` and the two-day period before it."""
    return _two_day_period(run_day), _two_day_period(date_sub(run_day, 2))


def search_request_body(skus: Column, run_day: Column) -> Column:
    current_period, past_period = comparison_periods(run_day)
    return to_json(
        _named_struct(
            currentPeriod=current_period,
            pastPeriod=past_period,
            nmIds=skus,
            topOrderBy=lit(PHRASE_SELECTION_METRIC),
            orderBy=_named_struct(field=lit(PHRASE_SORT_FIELD), mode=lit("asc")),
            limit=lit(PHRASES_PER_SKU),
        )
    )


def ad_request_item(campaign_id: Column, day: Column) -> Column:
    """Build the statistics request entry for one campaign on a single day."""
    return to_json(
        _named_struct(
            id=campaign_id, dates=array_repeat(date_format(day, API_DATE_FORMAT), 2)
        )
    )


def price_update_payload(
    min_price: Column, price: Column, offer_id: Column, product_id: Column
) -> Column:
    """Build the payload that updates one product's prices. The API expects monetary amounts as strings."""
    item = _named_struct(
        min_price=min_price.cast("string"),
        price=price.cast("string"),
        offer_id=offer_id,
        product_id=product_id,
    )
    return to_json(_named_struct(prices=array(item)))
