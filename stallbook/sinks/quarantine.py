"""The quarantine table for all records that readers reject. It references raw captures instead of copying them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stallbook.functions.clock import to_business_date
from stallbook.operators.validation import NO_ITEMS, first_match_sql
from stallbook.schemas import Table
from stallbook.sinks.store import Days, Store
from stallbook.sources.position_pages import UNNAMED_CATEGORY

# place is the item or row number within the capture, or 0 if the whole capture is rejected.
QUARANTINE = Table(
    "quarantine",
    "source string, capture_id bigint, place int, reason string, fetch_day date",
    key=("source", "capture_id", "place"),
    partition="fetch_day",
    shared=True,
)

# The source recorded for unusable responses, regardless of which reader rejected them.
RESPONSE_SOURCE = "response_file_scan"
# An otherwise valid ranking row with an unnamed category is rejected by the load job, not by the reader.
CATEGORY_SOURCE = "positions_load"


@dataclass(frozen=True)
class RejectSource:
    """A reader's source name in the quarantine table, and the columns that identify its rejected records."""

    name: str
    capture_id: str
    place: str

    def rejects(self, records: DataFrame) -> DataFrame:
        rejected = records.filter(f"error <> '{NO_ITEMS}'")
        source_rules = {
            RESPONSE_SOURCE: f"{self.place} IS NULL",
            CATEGORY_SOURCE: f"error = '{UNNAMED_CATEGORY}'",
        }
        source_rules[self.name] = "true"
        return rejected.withColumn(
            "fetch_day", to_business_date(col("fetched_at"))
        ).selectExpr(
            f"{first_match_sql(source_rules)} AS source",
            f"{self.capture_id} AS capture_id",
            f"coalesce({self.place}, 0) AS place",
            "error AS reason",
            "fetch_day",
        )

    def quarantine(
        self, store: Store, records: DataFrame, fetch_days: Days = None
    ) -> None:
        """Append rejected records that aren't quarantined yet. Passing all their ``fetch_days`` saves a scan."""
        store[QUARANTINE].append_new(self.rejects(records), days=fetch_days)


AD_SNAPSHOTS = RejectSource("ad_snapshot_extract", "response_id", "item_no")
SEARCH_ITEMS = RejectSource("search_item_extract", "response_id", "item_no")
PRICE_ITEMS = RejectSource("price_item_extract", "response_id", "item_no")
WORKBOOK_ROWS = RejectSource("workbook_row_scan", "file_id", "row_no")
POSITION_ROWS = RejectSource("position_row_parse", "page_id", "row_no")
OFFER_ROWS = RejectSource("offer_price_parse", "page_id", "row_no")

# Sources for records rejected by job-specific validation rules.
PRICE_UPDATES = RejectSource("price_update_outbox", "response_id", "item_no")
STREAMED_PRICE_ITEMS = RejectSource(
    "stream_price_change_alerts", "response_id", "item_no"
)
LATE_POLLS = RejectSource("stream_ad_deltas", "response_id", "item_no")


def get_response_rejects(classified_responses: DataFrame) -> DataFrame:
    """Return response-level rejects, for responses whose items are not validated by any reader."""
    records = classified_responses.withColumn(
        "error", expr("nullif(outcome, 'usable')")
    )
    return RejectSource(RESPONSE_SOURCE, "response_id", "0").rejects(records)
