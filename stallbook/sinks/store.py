"""Versioned tables. Each write goes to a new numbered folder and is committed once Spark marks it ``_SUCCESS``::

    search_history/commit=000001-all/day=2025-03-08/...                      overwrites the whole table
    search_history/commit=000002-days-20250309-20250309/day=2025-03-09/...   overwrites the partitions it contains
    search_history/commit=000003-rows-20250309-20250310/day=2025-03-09/...   appends rows

The folder name includes the date range when the writer knows it, so readers can prune commits by date.
Appended rows may share a key with stored rows and are deduplicated on read (merge-on-read). A partition that
spans many commits is compacted into one.

Overwriting Parquet in place deletes a partition before its replacement exists, so a job that fails in between
loses data. Here a failed write leaves a folder that readers ignore, and a job can read the partitions it is
overwriting. Nothing is ever deleted; ``superseded_folders`` lists what a retention job can remove. A table
supports one writer at a time, unless it is declared as shared.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallbook.folders import Folder
from stallbook.operators import keyed
from stallbook.runtime import (
    cached,
    has_low_parallelism,
    scratch_folder,
    ensure_parallelism,
)
from stallbook.schemas import Table

# A selection of partition dates, or None for no restriction.
Days = Collection[date] | None

# Batches that span at most this many days are written without an extra shuffle.
FEW_DAYS = 4
# A partition is compacted once it spans more than this many commits.
MAX_COMMITS_PER_DAY = 32

_log = logging.getLogger(__name__)

_COMMIT = re.compile(r"commit=(\d+)-(all|days|rows)(?:-(\d{8})-(\d{8}))?(?:-\w+)?")

# Options for lossless round trips through text formats. They preserve line feeds, leading and trailing
# whitespace, microseconds, and the distinction between an empty string (two quotes in CSV) and null.
_CSV_DIALECT = {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n"}
_WRITE_OPTIONS = {
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": {**_CSV_DIALECT, "mode": "FAILFAST", "nullValue": "\0"},
}


def collect_distinct_days(rows: DataFrame, column: str = "day") -> list[date]:
    """Collect a column's distinct dates in sorted order. Dates have low cardinality, so collecting them is safe."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


class _Commit(NamedTuple):
    number: int
    kind: str
    name: str
    first: str | None
    last: str | None

    def named_days(self) -> set[str]:
        first, last = (
            date(int(day[:4]), int(day[4:6]), int(day[6:]))
            for day in (self.first, self.last)
        )
        return {
            str(first + timedelta(days=offset))
            for offset in range((last - first).days + 1)
        }


class StoredTable:
    """A table stored as a folder of commits."""

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        self.spark = spark
        self.table = table
        self.folder = Folder(spark, f"{root.rstrip('/')}/{table.name}")

    def _commits(self) -> list[_Commit]:
        """List all commits, including incomplete ones, newest first."""
        matches = filter(None, map(_COMMIT.fullmatch, self.folder.names()))
        return sorted(
            (_Commit(int(match[1]), *match.group(2, 0, 3, 4)) for match in matches),
            reverse=True,
        )

    def _is_finished(self, commit: _Commit) -> bool:
        return self.folder.has(f"{commit.name}/_SUCCESS")

    def _folders(self, commit: _Commit) -> dict[str, str]:
        """Map each partition date in a commit to its folder. An unpartitioned table has one entry with an empty key."""
        path = f"{self.folder.path}/{commit.name}/"
        prefix = f"{self.table.partition}="
        if not self.table.partition:
            return {"": path}
        names = (
            name for name in self.folder.names(commit.name) if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): path + name for name in names}

    def version(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return next(
            (commit.number for commit in filter(self._is_finished, self._commits())), 0
        )

    def exists(self) -> bool:
        return self.version() > 0

    def _live_by_day(self, days: Days) -> dict[str, list[str]]:
        requested_days = (
            None if days is None or not self.table.partition else set(map(str, days))
        )
        folders_by_day, replaced_days = defaultdict(list), set()

        def filter_pending_days(candidate_days: Collection[str]) -> set[str]:
            return {
                day
                for day in candidate_days
                if requested_days is None or day in requested_days
            } - replaced_days

        for commit in self._commits():
            if (
                commit.first and not filter_pending_days(commit.named_days())
            ) or not self._is_finished(commit):
                continue
            folders = self._folders(commit)
            for day in (matched_days := filter_pending_days(folders)):
                folders_by_day[day].append(folders[day])
            if commit.kind == "days":
                replaced_days |= matched_days
            if commit.kind == "all" or replaced_days == requested_days:
                break
        return dict(sorted(folders_by_day.items()))

    def live_folders(self, days: Days = None) -> list[str]:
        """List the current data folders of the table, or of the given days, for any reader of the file format.

        After ``add_versions`` they also contain outdated row versions until the table is compacted.
        """
        return [
            folder for folders in self._live_by_day(days).values() for folder in folders
        ]

    def superseded_folders(self) -> list[str]:
        """List the folders of completed commits that new readers no longer use."""
        completed_commits = filter(self._is_finished, self._commits())
        committed_folders = {
            path
            for commit in completed_commits
            for path in self._folders(commit).values()
        }
        return sorted(committed_folders - set(self.live_folders()))

    def _scan(self, folders: list[str]) -> DataFrame:
        table = self.table.written
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self.spark.read.options(
            basePath=self.folder.path, **_READ_OPTIONS.get(table.file_format, {})
        )
        return reader.load(folders, table.file_format, table.ddl).selectExpr(
            *table.columns
        )

    def read(self, days: Days = None) -> DataFrame:
        """Read a snapshot of the table, or of the given days. Later writes are not visible in the result."""
        table = self.table.written
        direct_folders = []
        merge_folders = []
        for folders in self._live_by_day(days).values():
            (
                merge_folders if table.order and len(folders) > 1 else direct_folders
            ).extend(folders)
        rows = self._scan(direct_folders)
        if merge_folders:
            rows = rows.union(
                keyed.last_per_key(self._scan(merge_folders), table.key, table.order)
            )
        return rows.selectExpr(*self.table.columns)

    def last_appended(self) -> DataFrame:
        """Read the rows written by the latest completed ``append``."""
        latest = next(
            commit
            for commit in self._commits()
            if commit.kind == "rows" and self._is_finished(commit)
        )
        return self._scan(list(self._folders(latest).values()))

    def days_of(self, batch: DataFrame, known_days: Days = None) -> Days:
        """Return the days on which ``batch`` can match stored rows. Evaluates it unless ``known_days`` is given."""
        if not (self.table.partition and self.exists()):
            return None
        return (
            collect_distinct_days(batch, self.table.partition)
            if known_days is None
            else sorted(known_days)
        )

    def _arranged(self, rows: DataFrame, days: Days = None) -> DataFrame:
        """Select the table's columns and rebalance rows that may span many days, as each task writes a file per day.

        Unlike a repartition, a rebalance splits a partition that is too large for one task.
        """
        rows = rows.selectExpr(*self.table.columns)
        if self.table.partition and (days is None or len(days) > FEW_DAYS):
            return rows.hint("rebalance", self.table.partition)
        return rows

    def _commit(self, rows: DataFrame, kind: str, days: Days = None) -> None:
        table = self.table
        name_parts = [
            f"commit={max((commit.number for commit in self._commits()), default=0) + 1:06d}",
            kind,
        ]
        if days and table.partition and max(days) - min(days) < timedelta(days=366):
            name_parts += [str(day).replace("-", "") for day in (min(days), max(days))]
        if table.shared:
            name_parts.append(uuid.uuid4().hex[:12])
        path = f"{self.folder.path}/{'-'.join(name_parts)}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            path,
            table.file_format,
            "error",
            table.partition,
            **_WRITE_OPTIONS.get(table.file_format, {}),
        )
        _log.info("Wrote %s", path)

    def replace(self, rows: DataFrame) -> None:
        self._commit(self._arranged(rows), "all")

    def replace_days(self, rows: DataFrame, days: Days = None) -> None:
        """Overwrite the partitions present in ``rows``. An unpartitioned table is overwritten in full.

        Here and in ``append``, ``days`` must cover every date in ``rows``. Passing it can avoid a shuffle.
        """
        self._commit(
            self._arranged(rows, days), "days" if self.table.partition else "all", days
        )

    def append(self, rows: DataFrame, days: Days = None) -> None:
        self._commit(self._arranged(rows, days), "rows", days)
        # Compacting a shared table could hide rows that another job is appending concurrently.
        if not self.table.shared:
            self._fold(days)

    def _fold(self, days: Days) -> None:
        fragmented = [
            day
            for day, folders in self._live_by_day(days).items()
            if len(folders) > MAX_COMMITS_PER_DAY
        ]
        if fragmented:
            days, physical_table = (
                list(map(date.fromisoformat, filter(None, fragmented))),
                self._with_provenance(),
            )
            physical_table.replace_days(
                physical_table.read(days).hint("rebalance"), days
            )

    def _with_provenance(self) -> StoredTable:
        return StoredTable(
            self.spark,
            self.folder.path.removesuffix(self.table.name),
            self.table.written,
        )

    def append_if_any(self, rows: DataFrame, days: Days = None) -> None:
        """Like ``append``, but skip the commit if the table exists and ``rows`` is empty, as after a replay."""
        if not self.exists():
            self.append(rows, days)
            return
        with cached(rows):
            if rows.count():
                self.append(rows, days)

    def seed(self, history: DataFrame) -> None:
        """Initialize the table from the ``history`` scan, unless the table already exists."""
        if self.exists():
            return
        rows = (
            self.read()
            .unionByName(history, allowMissingColumns=True)
            .selectExpr(*self.table.columns)
        )
        is_small = self.table.partition and has_low_parallelism(history)
        self._commit(
            (
                ensure_parallelism(rows, self.table.partition)
                if is_small
                else self._arranged(rows)
            ),
            "all",
        )

    def upsert(self, batch: DataFrame, days: Days = None) -> None:
        """Upsert ``batch``, keeping the latest row per key. Only the affected partitions are rewritten.

        Here and in ``append_new``, ``days`` must cover every date in the batch. Passing it avoids an extra scan.
        """
        table = self.table
        days = self.days_of(batch, days)
        if days != []:
            merged = keyed.upsert(
                self.read(days),
                batch.selectExpr(*table.columns),
                table.key,
                table.order,
            )
            self.replace_days(merged, days)

    def add_versions(self, batch: DataFrame) -> None:
        """Upsert using merge-on-read: append the batch's latest row per key. Write cost scales with the batch size."""
        table, days = self.table, self.days_of(batch)
        if days or (days is None and not batch.isEmpty()):
            self.append(
                keyed.last_per_key(
                    batch.selectExpr(*table.columns), table.key, table.order
                ),
                days,
            )

    def append_new(
        self, batch: DataFrame, order: Sequence[str] = (), days: Days = None
    ) -> None:
        """Append the first row, by ``order``, for each key not yet in the table. Existing rows are never updated."""
        table = self.table
        days = self.days_of(batch, days)
        if days != []:
            new_rows = keyed.find_rows_to_insert(
                self.read(days),
                batch.selectExpr(*table.columns, *order),
                table.key,
                order,
            )
            self.append_if_any(new_rows, days)

    def compact(self) -> None:
        """Rewrite the table as one commit without outdated row versions, for readers that access the files directly."""
        physical_table = self._with_provenance()
        physical_table.replace(physical_table.read())


class Store:
    """An output folder of tables. ``root`` defaults to a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or scratch_folder(spark)).rstrip("/")

    def __getitem__(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, self.root, table)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the result read back from storage."""
        stored_table = self[table]
        stored_table.replace(rows)
        return stored_table.read()
