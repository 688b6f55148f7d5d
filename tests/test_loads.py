from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallbook import schemas
from stallbook.plans import loads
from stallbook.reports.ad_totals import campaign_day_totals
from stallbook.sinks.quarantine import QUARANTINE
from stallbook.sinks.store import StoredTable
from stallbook.sources.tables import SchemaMismatch
from tests.support.builders import (
    DAY,
    timestamp_at,
    poll,
    ranking_html,
    make_response,
    write_tables,
)
from tests.support.compare import assert_rows


def test_increments_handle_duplicates_unchanged_counters_corrections_and_day_rollover(
    spark, tmp_path, store
):
    next_day = DAY + timedelta(days=1)
    first_batch = [
        poll(1, 10, 100, 10.5),
        poll(2, 11, 150, 17),
        poll(3, 11, 999, 99),
        poll(4, 11, 40, 4, campaign=2),
    ]
    second_batch = [
        poll(5, 12, 150, 17),
        poll(6, 13, 140, 16),
        poll(7, 33, 20, 2, day=next_day),
    ]
    loads.ads_ledger_load(
        spark, write_tables(tmp_path / "first", api_responses=first_batch), store.root
    )
    ledger_df = loads.ads_ledger_load(
        spark,
        write_tables(tmp_path / "all", api_responses=first_batch + second_batch),
        store.root,
    )
    assert_rows(
        ledger_df.select("campaign_id", "api_received_at", "views", "spent"),
        [
            (1, timestamp_at(10), 100, 10.5),
            (1, timestamp_at(11), 50, 6.5),
            (1, timestamp_at(12), 0, 0),
            (1, timestamp_at(13), -10, -1),
            (1, timestamp_at(33), 20, 2),
            (2, timestamp_at(11), 40, 4),
        ],
    )
    totals_df = campaign_day_totals(spark, store.root).select(
        "campaign_id", "day", "views"
    )
    assert_rows(totals_df, [(1, DAY, 140), (1, next_day, 20), (2, DAY, 40)])


def test_skips_poll_whose_key_exists_in_any_partition(spark, tmp_path):
    existing_row = {
        "day": DAY - timedelta(days=400),
        "api_received_at": timestamp_at(10),
        "campaign_id": 1,
        "views": 3,
    }
    data_dir = write_tables(
        tmp_path, ad_ledger=[existing_row], api_responses=[poll(1, 10, 100)]
    )
    assert_rows(loads.ads_ledger_load(spark, data_dir).select("views"), [(3,)])


def test_received_date_index_is_built_and_unchanged_by_replay(spark, tmp_path, store):
    old_day = DAY - timedelta(days=400)
    ledger = store[schemas.AD_LEDGER]
    existing_row = {
        "day": old_day,
        "api_received_at": timestamp_at(10),
        "campaign_id": 1,
        "views": 3,
    }
    data_dir = write_tables(
        tmp_path / "in", ad_ledger=[existing_row], api_responses=[poll(1, 10, 100)]
    )
    index_dir = Path(ledger.folder.path, "_received")
    listings = []
    # The completion marker must be ignored when the index itself is missing.
    ledger.folder.touch("_received/complete/1")
    for _ in range(2):
        assert_rows(
            loads.ads_ledger_load(spark, data_dir, store.root).select("views"), [(3,)]
        )
        listings.append(set(index_dir.rglob("*")))
    assert listings[0] == listings[1] and {
        path.name for path in index_dir.iterdir()
    } == {"pairs", "complete"}
    assert_rows(
        spark.read.parquet(str(index_dir / "pairs")), [(DAY, old_day), (DAY, DAY)]
    )


def test_null_received_timestamps_do_not_block_inserts_and_are_indexed_once(
    spark, tmp_path, store
):
    existing_rows = [{"day": day, "campaign_id": 1, "views": 3} for day in (DAY, None)]
    polls = [{**poll(1, 10, 100), "fetched_at": None}] * 2
    ledger_df = loads.ads_ledger_load(
        spark,
        write_tables(tmp_path, ad_ledger=existing_rows, api_responses=polls),
        store.root,
    )
    assert_rows(ledger_df.select("views"), zip([3, 3, 97]))
    assert_rows(
        spark.read.parquet(f"{store.root}/ad_ledger/_received/pairs"),
        [(None, DAY), (None, None)],
    )


def test_merge_prunes_partitions_and_replay_is_noop_after_1000_commits(
    spark, tmp_path, store, monkeypatch
):
    old_day = DAY - timedelta(days=30)
    ledger = store[schemas.AD_LEDGER]
    existing_rows = [
        {
            "day": day,
            "api_received_at": timestamp_at(9, day),
            "campaign_id": 1,
            "views": 3,
        }
        for day in (old_day, DAY)
    ]
    polls = [poll(1, 10 - 30 * 24, 5, day=old_day), poll(2, 10, 100)]
    data_dir = write_tables(
        tmp_path / "in", ad_ledger=existing_rows, api_responses=polls
    )
    loads.ads_ledger_load(spark, data_dir, store.root, last_day=old_day)
    (second_commit,) = Path(ledger.folder.path).glob("commit=000002-*")
    for version in range(3, 1001):
        shutil.copytree(
            second_commit,
            second_commit.with_name(
                second_commit.name.replace("000002", f"{version:06d}")
            ),
        )
    ledger.folder.touch("_received/complete/1000")

    scanned_paths = []
    opened_commits = set()
    original_scan = StoredTable._scan
    original_folders = StoredTable._folders
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, paths: scanned_paths.extend(paths) or original_scan(table, paths),
    )
    monkeypatch.setattr(
        StoredTable,
        "_folders",
        lambda table, commit: opened_commits.add(commit.number)
        or original_folders(table, commit),
    )
    readings_df = loads.ADS.all_readings(spark, data_dir)
    for batch_filter in ("response_id = 2", "response_id = 2", "false"):
        loads.ADS.merge(ledger, readings_df.filter(batch_filter))
    assert {Path(folder).name for folder in scanned_paths} == {f"day={DAY}"}
    assert opened_commits == {1, 1001} and ledger.version() == 1001
    assert_rows(ledger.read([DAY]).select("views"), [(3,), (97,)])


def test_quarantines_invalid_responses_and_items_but_not_empty_responses(
    spark, tmp_path, store
):
    bodies = [[], "[{", {}, [{"dates": ["2025-03-20"]}, {"dates": []}]]
    responses = [
        make_response(response_id, "ad_stats", body)
        for response_id, body in enumerate(bodies)
    ]
    loads.ads_ledger_load(
        spark, write_tables(tmp_path, api_responses=responses * 2), store.root
    )
    assert_rows(
        store[QUARANTINE].read(),
        [
            ("response_file_scan", 1, 0, "malformed", DAY),
            ("response_file_scan", 2, 0, "wrong_shape", DAY),
            ("ad_snapshot_extract", 3, 2, "bad_day", DAY),
        ],
    )


def test_quarantines_unnamed_categories_and_ignores_unlisted_ones(
    spark, tmp_path, store
):
    html = ranking_html(["1<br>A", "1 %", "1 ₽", "1"])
    data_dir = write_tables(
        tmp_path,
        position_pages=[
            (1, "unnamed", timestamp_at(9), html),
            (2, "root", timestamp_at(9), html),
        ],
        category_tree=[("root", None, "Root", ["unnamed"])],
    )
    assert loads.positions_load(spark, data_dir, store.root).isEmpty()
    assert_rows(
        store[QUARANTINE].read(), [("positions_load", 1, 1, "unnamed_category", DAY)]
    )


def test_missing_column_fails_before_any_write(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, api_responses=[poll(1, 10, 100)])
    path = tmp_path / "api_responses.parquet"
    pq.write_table(pq.read_table(path).drop_columns("status"), path)
    with pytest.raises(
        SchemaMismatch, match="api_responses.status should be int but is missing"
    ):
        loads.ads_ledger_load(spark, data_dir, store.root)
    assert not store[schemas.AD_LEDGER].exists()
