"""Helpers for running the corpus operators' NumPy code in Spark query plans."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, make_valid_utf8

from stallbook.folders import Folder
from stallbook.llm.arrays import steps
from stallbook.llm.texts import text_blocks
from stallbook.runtime import scratch_folder

BLOCK_BYTES = 1 << 18
_PACKAGE = __name__.partition(".")[0]
_ARCHIVE = f"{_PACKAGE}-sources.zip"
_CELLS_PER_SLICE = 1 << 14
# Input splits per partial aggregation task, and upstream tasks per merge in the aggregation tree.
_SPLITS_PER_TASK, FAN_IN = 4, 256

BatchAccumulator = Callable[[np.ndarray, pa.RecordBatch], None]


def _sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    spark.sparkContext.addPyFile(
        Folder(spark, scratch_folder(spark)).write(_ARCHIVE, buffer.getvalue())
    )


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_kernel(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` to blocks of the ``text`` column as an Arrow UDF.

    The UDF is marked nondeterministic only so that a downstream filter doesn't make Spark evaluate it twice.
    """

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
            texts = texts.cast(pa.string())
            for block in text_blocks(texts, block_bytes):
                yield kernel(texts[block], *(column[block] for column in extra_arrays))

    ship_package(spark)
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()(
        sanitize_text(), *extra_cols
    )


def _merge_slices(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for start, branch, cells in zip(
            batch["start"].to_pylist(), batch["branch"].to_pylist(), batch["cells"]
        ):
            totals[start, branch] = totals.get((start, branch), 0) + np.frombuffer(
                cells.as_buffer(), dtype
            )
    for (start, branch), total in totals.items():
        yield pa.record_batch(
            {"start": [start], "branch": [branch], "cells": [total.tobytes()]}
        )


def aggregate_slices(
    df: DataFrame,
    accumulate: BatchAccumulator,
    shape: tuple[int, ...],
    dtype: type,
    slice_cells: int = _CELLS_PER_SLICE,
) -> DataFrame:
    """Aggregate ``df`` into an array with ``accumulate(total, batch)`` and return its non-zero slices.

    Each output row holds one slice's ``start`` and ``cells``. Tasks compute partial sums, which are merged
    slice by slice in a tree aggregation so that no task's input grows with the dataset.
    """
    spark = df.sparkSession
    schema = "start long, branch long, cells binary"

    def aggregate_partition(batches):
        total = np.zeros(shape, dtype)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            accumulate(total, batch)
        for block in steps(total.size, slice_cells):
            if (cells := total.reshape(-1)[block]).any():
                yield pa.record_batch(
                    {
                        "start": [block.start],
                        "branch": [partition_id],
                        "cells": [cells.tobytes()],
                    }
                )

    ship_package(spark)
    num_branches = max(
        2 * spark.sparkContext.defaultParallelism,
        df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    slices = df.coalesce(num_branches).mapInArrow(aggregate_partition, schema)
    while num_branches > 1:
        shuffled_df = slices.withColumn(
            "branch", expr(f"branch DIV {FAN_IN}")
        ).repartition("start", "branch")
        slices = shuffled_df.mapInArrow(partial(_merge_slices, dtype=dtype), schema)
        num_branches = math.ceil(num_branches / FAN_IN)
    return slices.drop("branch")


def aggregate_array(
    df: DataFrame, accumulate: BatchAccumulator, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-shape array with ``accumulate(total, batch)``. Only the result is collected."""
    result = np.zeros(math.prod(shape), dtype)
    for start, cells in aggregate_slices(df, accumulate, shape, dtype).collect():
        result[start : start + _CELLS_PER_SLICE] += np.frombuffer(cells, dtype)
    return result.reshape(shape)


def make_text_accumulator(
    accumulate: Callable[[np.ndarray, pa.StringArray], None],
) -> BatchAccumulator:
    """Return a batch accumulator that calls ``accumulate(total, texts)`` on each block of a batch's first column."""

    def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        texts = batch.column(0).cast(pa.string())
        for block in text_blocks(texts, BLOCK_BYTES):
            accumulate(total, texts[block])

    return accumulate_batch


def aggregate_text_counts(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, pa.StringArray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all documents into an array of counts with ``accumulate(counts, texts)``."""
    return aggregate_array(
        docs.select(sanitize_text()), make_text_accumulator(accumulate), shape, np.int64
    )
