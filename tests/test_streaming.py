"""Check that streaming and batch loads produce the same tables regardless of batching, duplicates or restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stallbook import schemas
from stallbook.plans.loads import LoadSpec
from stallbook.runtime import session_settings
from stallbook.sinks.quarantine import QUARANTINE
from stallbook.streaming import ad_deltas, loads, price_alerts
from stallbook.streaming.runner import read_file_stream
from tests.support.builders import (
    DAY,
    timestamp_at,
    write_stream_file,
    poll,
    make_price_item,
    make_response,
    write_tables,
)
from tests.support.compare import assert_rows


@pytest.fixture
def one_state_partition(spark):
    """Use one state partition so that expiring keys and keys that emit rows share a task and an output batch."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def run_deliveries(spark, input_dir, start_query, *batches):
    """Write each batch of responses and run the query until it has caught up. Return the last query."""
    for responses in batches:
        write_stream_file(input_dir, schemas.API_RESPONSES, responses)
        query = start_query(
            read_file_stream(spark, str(input_dir), schemas.API_RESPONSES)
        )
        query.awaitTermination()
    return query


def test_crash_between_commit_and_checkpoint_does_not_double_count(
    spark, tmp_path, store, monkeypatch
):
    load = loads.STREAMS["ads"]
    original_commit = LoadSpec.commit

    def start_query(stream_df):
        return loads.start_load(load, stream_df, store, "unused")

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(LoadSpec, "commit", commit_and_crash)
        run_deliveries(
            spark,
            tmp_path / "inbox",
            start_query,
            [poll(1, 10, 100), make_response(2, "ad_stats", "[")],
        )
    run_deliveries(spark, tmp_path / "inbox", start_query, [poll(3, 24.5, 130)])
    assert_rows(load.result(store).select("day", "views"), [(DAY, 100), (DAY, 30)])
    assert store[QUARANTINE].read().count() == 1


def test_price_alerts_match_readings_within_one_day_once_despite_late_arrival(
    spark, tmp_path, store
):
    def make_price_page(response_id, side, hours, *products):
        items = [
            make_price_item("A", product_id, 90, price)
            for product_id, price in products
        ]
        return make_response(
            response_id,
            f"prices_{side}",
            {"items": items},
            fetched_at=timestamp_at(hours),
        )

    run_deliveries(
        spark,
        tmp_path / "inbox",
        lambda stream_df: price_alerts.start_price_alerts(stream_df, store),
        [
            make_price_page(1, "after", 0, (1, 110), (2, 110), (3, 110), (4, 100)),
            make_price_page(2, "before", 1, (1, 100), (4, 100)),
        ],
        [
            make_price_page(3, "before", 24, (1, 100), (2, 100), (2, 100)),
            make_price_page(4, "before", 24.001, (3, 100)),
        ],
        [
            make_price_page(5, "before", 240, (5, 100)),
            make_price_page(6, "after", 240, (5, 100)),
        ],
        [make_price_page(7, "before", 241)],
        [
            make_price_page(8, "after", -23, (4, 101)),
            make_price_page(9, "before", 2, (1, 100)),
        ],
    )
    assert_rows(
        store[price_alerts.PRICE_ALERTS].read().select("product_id"), [(1,), (2,), (4,)]
    )


def test_stateful_deltas_accept_late_polls_and_evict_expired_state(
    spark, tmp_path, store, one_state_partition
):
    later_day = DAY + timedelta(days=10)
    query = run_deliveries(
        spark,
        tmp_path / "inbox",
        lambda stream_df: ad_deltas.start_ad_deltas(stream_df, store),
        [poll(1, 10, 100), poll(1, 10, 100), poll(2, 12, 150)],
        [poll(3, 11, 120), poll(4, 13, 160), poll(5, 250, 7, day=later_day)],
        [poll(6, 251, 2**60, day=later_day)],
        [
            poll(7, 14, 170),
            poll(8, 251, 1, day=later_day),
            make_response(9, "ad_stats", [{"dates": []}]),
        ],
    )
    assert_rows(
        store[ad_deltas.AD_DELTAS].read().select("views"),
        zip([100, 50, -30, 40, 7, 2**60 - 7]),
    )
    assert_rows(
        store[QUARANTINE].read().select("capture_id", "reason"),
        [(7, "too_late"), (9, "bad_day")],
    )
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }
    assert state_row_counts["applyInPandasWithState"] == 1


def test_archive_replay_is_idempotent(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "in",
        api_responses=[poll(hour, hour, 10 * hour) for hour in range(1, 7)],
    )
    for _ in range(2):
        assert_rows(
            loads.stream_ad_increments(spark, data_dir, store.root).select("views"),
            [(10,)] * 6,
        )
        assert store[loads.AD_INCREMENTS].version() == 3
        assert spark.read.parquet(f"{store.root}/_inbox/ad_increments").count() == 6
