"""Near-duplicate document detection using SimHash fingerprints indexed in BK-trees.

Two fingerprints at Hamming distance r differ in at most r of any set of disjoint bit blocks (Manku et al.,
"Detecting near-duplicates for web crawling", 2007). One tree is built per value of each combination of blocks,
so a fingerprint only has to query the trees for its own values. The search has no false negatives.

Tasks build the trees in shards and write them to the shared folder. Every task with queries for a shard
memory-maps it from there, so no single process ever holds all fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct, xxhash64

from stallbook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    union_sets,
)
from stallbook.llm.bk_trees import BKForest
from stallbook.llm.execution import apply_text_kernel, ship_package
from stallbook.llm.files import read_arrays, resolve_task_folder, write_arrays
from stallbook.llm.frames import doc_key, unused_column_name
from stallbook.llm.hot_keys import skew_aware_lookup, count_by_key
from stallbook.llm.texts import is_ascii_whitespace, span_digests, utf8_bytes
from stallbook.operators.graph import connected_components
from stallbook.runtime import materialize_to_parquet

SEED = 42
# Larger buckets, which only arise from clusters of near-duplicates, are split into several trees.
MAX_TREE_NODES = 4096
_TARGET_TREE_NODES = 512
_SHARD_NODES = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _shingle_hashes(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. Whitespace is normalized to one space after each word."""
    content, offsets = utf8_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    is_space = is_ascii_whitespace(content)
    word_ends = is_space & ~np.roll(is_space, 1)
    word_offsets = np.searchsorted(np.flatnonzero(word_ends), offsets)
    normalized = np.where(is_space, np.uint8(ord(" ")), content)[~is_space | word_ends]
    starts = np.append(0, np.flatnonzero(normalized == ord(" ")) + 1)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    return (
        span_digests(
            normalized,
            starts[first_words],
            starts[first_words + np.repeat(widths, shingle_counts)] - 1,
            SEED,
        ),
        shingle_counts,
    )


def simhashes(texts: pa.StringArray, shingle_words: int) -> pa.Int64Array:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the text's shingle hashes."""
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = 256 * segment_ids(sizes_to_offsets(shingle_counts))
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    The number and width of the masks grow with the fingerprint count to keep the trees small.
    """
    for num_blocks in range(radius + 1, radius + 6):
        if num_fingerprints <= _TARGET_TREE_NODES * 2 ** (
            64 * (num_blocks - radius) / num_blocks
        ):
            break
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_bits, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _search_shards(
    batches: Iterator[pa.RecordBatch], folder: str, radius: int
) -> Iterator[pa.RecordBatch]:
    """Query the BK-trees and yield edges that preserve the matches' connectivity, at most one per fingerprint."""
    load_forest = lru_cache(1)(
        lambda shard: BKForest(**read_arrays(f"{folder}/{shard}.arrow"))
    )
    for batch in batches:
        shard_ids, tree_ids, fingerprints = (
            batch[name].to_numpy() for name in ("shard", "tree", "fingerprint")
        )
        for run in runs(shard_ids):
            forest = load_forest(shard_ids[run.start])
            queries = fingerprints[run]
            vertices = np.concatenate([forest.fingerprints, queries])
            roots = np.arange(len(vertices))
            for query_ids, node_ids in forest.within(tree_ids[run], queries, radius):
                is_different = queries[query_ids] != forest.fingerprints[node_ids]
                union_sets(
                    roots,
                    len(forest.fingerprints) + query_ids[is_different],
                    node_ids[is_different],
                )
            has_edge = vertices != vertices[roots]
            yield pa.record_batch(
                {"fingerprint": vertices[has_edge], "other": vertices[roots[has_edge]]}
            )


def link_similar_fingerprints(
    distinct_df: DataFrame, radius: int, max_tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges that connect, directly or transitively, all distinct ``fingerprint`` values within ``radius`` bits."""
    spark = distinct_df.sparkSession
    num_fingerprints = distinct_df.count()
    masks = block_masks(num_fingerprints, radius)
    folder = resolve_task_folder(spark)
    num_shards = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(num_fingerprints * len(masks) / _SHARD_NODES),
    )
    masked_df = distinct_df.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    entries_df = masked_df.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    part_counts_df = entries_df.groupBy("bucket").agg(
        expr(f"ceil(count(*) / {max_tree_nodes}) AS parts")
    )
    entries_df = entries_df.join(
        materialize_to_parquet(part_counts_df.filter("parts > 1")), "bucket", "left"
    ).fillna(1, "parts")
    entries_df = entries_df.withColumn(
        "home", expr("pmod(xxhash64(fingerprint), parts)")
    )

    def assign_trees(part_expr: str) -> DataFrame:
        trees_df = entries_df.selectExpr("*", f"{part_expr} AS part").withColumn(
            "tree", xxhash64("bucket", "part")
        )
        return trees_df.selectExpr(
            f"pmod(tree, {num_shards}) AS shard", "tree", "fingerprint", "home"
        )

    def write_shard(shard_key, table):
        tree_ids = table["tree"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        order = np.lexsort((mix64(fingerprints), tree_ids))
        write_arrays(
            f"{folder}/{shard_key[0].as_py()}.arrow",
            BKForest.grow(tree_ids[order], fingerprints[order])._asdict(),
        )
        return pa.table({"nodes": [len(order)]})

    ship_package(spark)
    assign_trees("home").drop("home").groupBy("shard").applyInArrow(
        write_shard, "nodes long"
    ).agg(F.sum("nodes")).collect()
    queries_df = assign_trees("explode(sequence(home, parts - 1))").repartition(
        num_shards, "shard", "home"
    )
    queries_df = queries_df.drop("home").sortWithinPartitions("shard", "tree")
    search = partial(_search_shards, folder=folder, radius=radius)
    return materialize_to_parquet(
        queries_df.mapInArrow(search, "fingerprint long, other long")
    )


def _fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc`` key and ``fingerprint``, and each fingerprint's cluster representative key (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 31 bits."
        )
    fingerprint = apply_text_kernel(
        docs.sparkSession, partial(simhashes, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize_to_parquet(
        docs.select(doc_key().alias("doc"), fingerprint.alias("fingerprint"))
    )
    first_doc = expr("min(struct(doc.doc_id IS NULL AS nameless, doc)) AS first")
    distinct_df = materialize_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(first_doc)
    )
    components_df = connected_components(
        link_similar_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    clustered_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = clustered_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives_df = materialize_to_parquet(
        clustered_df.groupBy("component").agg(expr("min(first).doc AS leader"))
    )
    return fingerprints_df, clustered_df.join(representatives_df, "component").select(
        "fingerprint", "leader"
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    Null or blank text has fingerprint 0, which is matched like any other. Fingerprints are connected when their
    Hamming distance is at most ``max_distance``. Duplicate rows are preserved. Rows with a null id can connect
    other rows, and a component with only such rows has a null id. Other columns are ignored.
    """
    fingerprints_df, representatives_df = _fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    joined_df = skew_aware_lookup(
        fingerprints_df,
        count_by_key(fingerprints_df, "fingerprint"),
        materialize_to_parquet(representatives_df),
    )
    return joined_df.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``cluster_by_simhash`` cluster, with all its columns.

    Exact duplicates are reduced to one row. Ties on id and text are broken by the remaining columns.
    """
    _, representatives_df = _fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    keyed_df = docs.withColumn(key_col := unused_column_name(docs), doc_key())
    tiebreak_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name.lower() != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(struct(*tiebreak_cols).cast("string"))
    )
    deduped_df = (
        keyed_df.withColumn(rank_col := unused_column_name(keyed_df), row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduped_df.join(
        representatives_df.select(col("leader").alias(key_col)).distinct(),
        key_col,
        "left_semi",
    ).drop(key_col)
