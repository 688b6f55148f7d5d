"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from stallbook.llm.decontamination import find_leaks
from stallbook.llm.embedding_dedup import cluster_embeddings
from stallbook.llm.line_dedup import drop_common_lines, index_lines
from stallbook.llm.pieces import encode_pieces
from stallbook.llm.quality import QualityModel, fit_quality_model, score_quality
from stallbook.llm.simhash_dedup import cluster_by_simhash
from stallbook.llm.substring_dedup import drop_repeated_passages
from stallbook.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_file,
)
from stallbook.llm.token_files import write_token_files
from stallbook.llm.toxicity import SEED_WORDS, fit_toxicity_chain, score_toxicity
from stallbook.llm.url_filter import classify_urls, build_rule_table
from stallbook.runtime import scratch_folder

MIN_QUALITY = 0.7
MIN_LINE_LENGTH, MIN_LINE_DOCUMENTS = 20, 3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.9
EOS_TOKEN_ID = 2
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# DuckDB SQL equivalent of ``line_dedup``.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, line, line_no, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and return overall and per-category probabilities."""
    docs = read_documents(spark, data_dir)
    chain = fit_toxicity_chain(
        docs, read_corpus_table(spark, data_dir, "labels"), ["toxic"], SEED_WORDS
    )
    category_cols = [f"p_{name}" for name in SEED_WORDS]
    return score_toxicity(docs, chain).selectExpr(
        "doc_id", "p_toxic > 0.5 AS toxic", "p_toxic", *category_cols
    )


def encoding_checksums() -> list[Column]:
    """Return the token count and checksum columns used to compare two encodings of a corpus."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and return checksums of the ids and decoded text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir),
        decode=True,
    )
    return encoded_df.select("doc_id", *encoding_checksums())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in a document with a lower id, and report the repeated and removed spans."""
    return drop_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size(repeated) > 0 AS has_repeat",
        "aggregate(repeated, 0L, (total, span) -> total + span.stop - span.start) AS n_repeated_chars",
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed_chars",
        "repeated AS repeated_spans",
        "removed AS removed_spans",
        "text",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by its longest matching rule, falling back to a classifier fit on rule-matched URLs."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity and keep the first of each cluster."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_by_simhash(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token shards, then read each document back through the index and checksum it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = output_dir or scratch_folder(spark)
    dataset = write_token_files(
        docs,
        folder,
        resolve_tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return dataset.read(spark).select(
        "doc_id", "start", "n_tokens", crc32("payload").alias("ids_crc32")
    )


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    return drop_common_lines(
        docs, index_lines(docs, MIN_LINE_LENGTH), MIN_LINE_DOCUMENTS
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a checksum of the remaining text."""
    cleaned_df = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those whose labels were held out from training."""
    scored_df = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document that contains a verbatim or paraphrased benchmark item."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "cast(size(leaks) AS long) AS n_leaks",
        "coalesce(array_max(leaks.overlap), 0D) AS max_overlap",
        "leaks",
    )
