"""Daily overview with one row per seller account, combining metrics from all three marketplaces."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.operators.keyed import first_per_key, last_per_key
from stallbook.operators.validation import filter_valid
from stallbook.plans.loads import ADS, OFFERS, RATINGS, SEARCH
from stallbook.schemas import API_RESPONSES, OFFER_PAGES, RATING_WORKBOOKS, Table
from stallbook.sinks.store import Store
from stallbook.sources.layout import DEFAULT_LAYOUT, PageLayout
from stallbook.sources.responses import ITEM_ORDER
from stallbook.sources.tables import check_schemas

ACCOUNT_OVERVIEW = Table(
    "account_overview",
    "account_id bigint, day date, campaigns bigint, ad_spent decimal(28,2), ad_revenue decimal(28,2), "
    "search_rows bigint, search_clicks bigint, search_orders bigint, offers bigint, subsidised_offers bigint, "
    "products bigint, mean_rating double",
    key=("account_id", "day"),
    partition="day",
)


def _get_end_of_day_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each campaign's latest snapshot per day, as counters are cumulative. Same-second ties keep the first."""
    key = [*ACCOUNT_OVERVIEW.key, "campaign_id"]
    age = "TIMESTAMP_NTZ '1970-01-01' - api_received_at AS age"
    latest = first_per_key(
        snapshots.selectExpr(*key, "spent", "revenue", age, *ITEM_ORDER),
        key,
        ["age", *ITEM_ORDER],
    )
    return latest.select(
        *ACCOUNT_OVERVIEW.key, "spent", "revenue", lit(ADS.history.name).alias("source")
    )


def _get_latest_records(
    readings: DataFrame, table: Table, *value_cols: str
) -> DataFrame:
    """Return the latest record per account and table key, using the same ordering as the table's load."""
    key = ["account_id", *table.key]
    order_cols = table.written.order
    latest = last_per_key(
        readings.select(*key, *value_cols, *order_cols), key, order_cols
    )
    return latest.select(
        *ACCOUNT_OVERVIEW.key, *value_cols, lit(table.name).alias("source")
    )


def daily_overview(
    snapshots: DataFrame, search_items: DataFrame, offers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Aggregate valid readings from four sources. A union instead of joins combines them in a single shuffle."""
    sources = [
        _get_end_of_day_snapshots(snapshots),
        _get_latest_records(search_items, SEARCH.history, "clicks", "orders"),
        _get_latest_records(offers, OFFERS.history, "my_price", "price_in_display"),
        _get_latest_records(ratings, RATINGS.history, "rating"),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    return unioned.groupBy(*ACCOUNT_OVERVIEW.key).agg(
        *exprs(
            f"count_if(source = '{ADS.history.name}') AS campaigns",
            "sum(spent) AS ad_spent",
            "sum(revenue) AS ad_revenue",
            f"count_if(source = '{SEARCH.history.name}') AS search_rows",
            "sum(clicks) AS search_clicks",
            "sum(orders) AS search_orders",
            f"count_if(source = '{OFFERS.history.name}') AS offers",
            "count_if(price_in_display < my_price) AS subsidised_offers",
            f"count_if(source = '{RATINGS.history.name}') AS products",
            "avg(rating) AS mean_rating",
        )
    )


@entry_point
def account_daily_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write each account's daily advertising, search, storefront price and rating metrics as one table."""
    check_schemas(spark, data_dir, API_RESPONSES, OFFER_PAGES, RATING_WORKBOOKS)
    loads = (ADS, SEARCH, OFFERS.with_layout(layout), RATINGS)
    *readings, ratings = (
        filter_valid(load.all_readings(spark, data_dir)) for load in loads
    )
    accounts = RATINGS.scan(spark, data_dir).select("file_id", "account_id")
    overview = daily_overview(*readings, ratings.join(accounts, "file_id"))
    return Store(spark, output_dir).publish(ACCOUNT_OVERVIEW, overview)
