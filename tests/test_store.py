from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from stallbook.schemas import Table
from stallbook.sinks import store as store_module
from tests.support.builders import make_df
from tests.support.compare import assert_rows

NOTES = Table(
    "notes", "day date, name string, note string", key=("day", "name"), partition="day"
)
VERSIONED_NOTES = NOTES.ordered_by("version int")
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)
HISTORY = [(MONDAY, "a", "old"), (TUESDAY, "a", "old")]


@pytest.fixture
def notes(spark, store):
    table = store[VERSIONED_NOTES]
    table.seed(make_df(spark, NOTES, HISTORY))
    return table


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert not store[NOTES].exists()
    assert store[NOTES].read().dtypes == list(NOTES.types.items())
    assert store[NOTES].read().isEmpty()


def test_upsert_keeps_latest_version_even_if_null_or_out_of_order(spark, notes):
    notes.upsert(
        make_df(
            spark,
            VERSIONED_NOTES,
            [(TUESDAY, "a", None, 3), (TUESDAY, "a", "rival", 2)],
        )
    )
    notes.upsert(
        make_df(
            spark,
            VERSIONED_NOTES,
            [(TUESDAY, "a", "late", 1), (TUESDAY, "b", "new", 1)],
        )
    )
    notes.seed(make_df(spark, NOTES, HISTORY))
    assert_rows(
        notes.read(),
        [(MONDAY, "a", "old", None), (TUESDAY, "a", None, 3), (TUESDAY, "b", "new", 1)],
    )
    assert "commit=000001" in notes.live_folders([MONDAY])[0]
    assert [Path(folder).name for folder in notes.superseded_folders()] == [
        f"day={TUESDAY}"
    ] * 2


def test_append_new_keeps_existing_rows_and_first_row_per_new_key(spark, store):
    table = store[NOTES]
    table.seed(make_df(spark, NOTES, HISTORY))
    batch = [
        (MONDAY, "a", "rival", 0),
        (MONDAY, "b", "second", 2),
        (MONDAY, "b", "first", 1),
    ]
    table.append_new(make_df(spark, VERSIONED_NOTES, batch), order=["version"])
    table.compact()
    assert_rows(table.read(), [*HISTORY, (MONDAY, "b", "first")])
    assert len(table.live_folders()) == 2


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, notes):
    snapshot_df = notes.read()
    with pytest.raises(Exception, match="made-up failure"):
        notes.replace(
            snapshot_df.withColumn(
                "note", raise_error("made-up failure").cast("string")
            )
        )
    assert_rows(notes.read().drop("version"), HISTORY)
    notes.replace(snapshot_df.limit(0))
    assert notes.read().isEmpty()
    assert_rows(snapshot_df.drop("version"), HISTORY)


def test_commit_without_success_marker_is_ignored(spark, notes):
    writer = make_df(
        spark, VERSIONED_NOTES, [(MONDAY, "z", "half", 9)]
    ).write.partitionBy("day")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{notes.folder.path}/commit=000002-days")
    notes.upsert(make_df(spark, VERSIONED_NOTES, [(TUESDAY, "a", "new", 1)]))
    assert_rows(notes.read().drop("version"), [HISTORY[0], (TUESDAY, "a", "new")])


def test_single_row_batch_does_not_rewrite_large_partition(spark, store):
    table = store[VERSIONED_NOTES]
    table.seed(
        spark.range(50_000).selectExpr(
            f"DATE '{MONDAY}' AS day", "string(id) AS name", "'old' AS note"
        )
    )
    (seed_folder,) = table.live_folders()
    for note, version in (("new", 2), ("late", 1)):
        table.add_versions(
            make_df(spark, VERSIONED_NOTES, [(MONDAY, "7", note, version)])
        )
    table.add_versions(make_df(spark, VERSIONED_NOTES, []))
    assert table.version() == 3 and table.superseded_folders() == []
    assert [
        spark.read.parquet(folder).count()
        for folder in table.live_folders()
        if folder != seed_folder
    ] == [1, 1]
    assert_rows(table.read().groupBy("note").count(), [("old", 49_999), ("new", 1)])


def test_compacts_only_partitions_over_commit_limit(spark, notes, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_COMMITS_PER_DAY", 3)
    monday_folders = notes.live_folders([MONDAY])
    for version in (5, 1, 2, 3):
        notes.add_versions(
            make_df(
                spark, VERSIONED_NOTES, [(TUESDAY, "a", f"note {version}", version)]
            )
        )
    assert (
        notes.live_folders([MONDAY]) == monday_folders
        and len(notes.live_folders([TUESDAY])) == 2
    )
    assert_rows(notes.read(), [(MONDAY, "a", "old", None), (TUESDAY, "a", "note 5", 5)])
