"""Runtime utilities for jobs: scratch folders, checkpoints, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallbook.folders import Folder

T = TypeVar("T")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="stallbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/stallbook-{uuid.uuid4().hex}"


class WorkingFolder(Folder):
    """A temporary folder for intermediate files, deleted when the enclosing ``scratch_scope``, if any, exits.

    The path is generated rather than passed in, so cleanup can never delete pre-existing data.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, scratch_folder(spark))
        self._own = self._to_path(self.path)
        if scope := _scope.get():
            scope.callback(self.release)

    def release(self) -> None:
        self._files.delete(self._own, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's working folders and materialized data on exit. All reads of them must finish inside it."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _read_back(rows: DataFrame, folder: Folder, reader: SparkSession) -> DataFrame:
    rows.write.parquet(folder.path)
    return reader.read.schema(rows.schema).parquet(folder.path)


def materialize_to_parquet(
    rows: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    """Truncate lineage like ``checkpoint``, but through Parquet, so the planner gets accurate size statistics.

    A checkpoint keeps its plan's size estimate, which every join multiplies. The estimate explodes in loops, and
    makes Spark shuffle a skewed key to join a table that is actually small enough to broadcast. Pass
    ``reader`` to read the result in another session.
    """
    return _read_back(
        rows, WorkingFolder(rows.sparkSession), reader or rows.sparkSession
    )


class RollingCheckpoint:
    """A DataFrame materialized after every step, storing at most two copies plus one step's scratch data."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._folder: WorkingFolder | None = None

    def advance(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace ``rows`` with the materialized ``transform(rows)``. Delete the previous copy after the write."""
        spark = self.rows.sparkSession
        folder = WorkingFolder(spark)
        with scratch_scope():
            self.rows = _read_back(transform(self.rows), folder, spark)
        if self._folder:
            self._folder.release()
        self._folder = folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, without affecting the caller's other jobs."""
    session = spark.newSession()
    inherited_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited_settings, **settings}.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def has_low_parallelism(scan: DataFrame) -> bool:
    """Return whether a file scan's partitions would occupy at most half of the cluster's cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return not scan.isStreaming and 2 * scan.rdd.getNumPartitions() <= cores


def ensure_parallelism(scan: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a low-parallelism scan across all cores, round-robin or by ``partition_cols``, before costly work.

    Raw captures compress so well that one split can take minutes to parse. A scan with enough partitions is
    returned unchanged, so raw bodies are never shuffled in bulk.
    """
    if has_low_parallelism(scan):
        return scan.repartition(
            scan.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return scan
