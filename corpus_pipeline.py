"""Corpus pipeline from raw documents to token IDs: quality filter, line dedup, near dedup, decontamination, encoding.

Each stage reads the full materialized output of the previous one. All stages except the last preserve their input
columns, regardless of name. Null text is treated as empty, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when
from pyspark.sql.types import DataType

from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.pieces import encode_pieces
from stallbook.llm.quality import filter_by_quality
from stallbook.llm.queries import (
    MAX_BIT_DISTANCE,
    MIN_QUALITY,
    SHINGLE_WORDS,
    encoding_checksums,
    train_quality_model,
    remove_boilerplate,
)
from stallbook.llm.simhash_dedup import drop_near_duplicates
from stallbook.llm.tables import PIECE_MODEL, read_corpus_table, resolve_tokenizer_file
from stallbook.runtime import RollingCheckpoint, ensure_parallelism


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the documents and labels in ``sf_dir``.

    Scores depend only on the text, so null IDs get no special handling and duplicate rows get the same result.
    """
    return filter_by_quality(
        ensure_parallelism(docs), train_quality_model(spark, sf_dir), MIN_QUALITY
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for rows whose text changes.

    No rows are dropped, and rows without boilerplate are unchanged. Rows sharing an ID count as one document.
    """
    cleaned_df = remove_boilerplate(
        ensure_parallelism(docs).select("doc_id", "text", struct("*").alias("given"))
    )
    updates = {"text": col("text"), "n_chars": length("text")}

    def build_column(name: str, data_type: DataType) -> Column:
        original = col("given")[name]
        return (
            when(col("n_dropped") > 0, updates[name].cast(data_type)).otherwise(
                original
            )
            if name in updates
            else original
        )

    return cleaned_df.select(
        *(
            build_column(field.name, field.dataType).alias(field.name)
            for field in docs.schema
        )
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        ensure_parallelism(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``, regardless of their IDs."""
    return drop_contaminated(
        ensure_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and SentencePiece ``ids``, with checksums of the token IDs and decoded text."""
    encoded_df = encode_pieces(
        ensure_parallelism(docs), resolve_tokenizer_file(PIECE_MODEL), decode=True
    )
    return encoded_df.select("doc_id", *encoding_checksums(), "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to the shared directory.

    Each checkpoint is released once the next is written, so that directory holds at most two copies of the corpus.
    """
    checkpoint = RollingCheckpoint(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoint.advance(lambda docs: stage(spark, docs, sf_dir))
    return checkpoint.rows
