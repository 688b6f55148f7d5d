"""DataFrame helpers for document tables that may contain arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from stallbook.llm.execution import sanitize_text


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as a single struct column, and return the result with that column's name.

    The first column of ``lookup_df`` is its join key and must be unique.
    """
    keyed_df = df.withColumn(key_col := unused_column_name(df), join_key)
    struct_col = unused_column_name(keyed_df)
    struct_df = lookup_df.select(
        col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(struct_col),
    )
    return keyed_df.join(struct_df, key_col, "left").drop(key_col), struct_col


def doc_id() -> Column:
    return col("doc_id").cast("long")


def doc_key() -> Column:
    """Return a composite key that identifies a document even when ids are null or collide.

    Only duplicate rows share a key. Its fields are nullable to match the schema of a copy read back from disk.
    Otherwise, a join would cast the key and trigger another shuffle.
    """
    return F.struct(doc_id(), xxhash64(sanitize_text())).cast(
        "struct<doc_id long, text_hash long>"
    )


def deduplicate_labels(labels: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``doc_id`` with any non-null binary label in ``label_cols``. Conflicts resolve to 1."""
    flags = labels.select(
        doc_id().alias("doc_id"),
        *((col(c).cast("int") > 0).cast("int").alias(c) for c in label_cols),
    )
    return (
        flags.dropna(how="all", subset=list(label_cols))
        .groupBy("doc_id")
        .agg(*(F.max(c).alias(c) for c in label_cols))
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts, with ``digest``, ``text`` and the binary ``label_cols``.

    Documents are sampled by a hash of their id. Rows with a null id or no labels are ignored. Conflicting
    labels for the same document or text resolve to 1. If several texts share an id, one is chosen by its
    hash, so the row limit holds even with duplicate ids.
    """
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    texts = docs.select(doc_id().alias("doc_id"), sanitize_text().alias("text"))
    unique_labels = deduplicate_labels(labels, label_cols)
    sampled_labels = (
        unique_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "digest", xxhash64("text")
    )
    deduplicated_df = labelled_df.groupBy("doc_id").agg(
        F.min(F.struct("digest", "text")).alias("one"), *label_aggs
    )
    return (
        deduplicated_df.select("one.*", *label_cols)
        .groupBy("digest")
        .agg(F.min("text").alias("text"), *label_aggs)
    )
