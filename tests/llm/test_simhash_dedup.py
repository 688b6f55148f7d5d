from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.bk_trees import BKForest, hamming_distance
from stallbook.llm.queries import simhash_dedup
from stallbook.llm.simhash_dedup import (
    block_masks,
    drop_near_duplicates,
    link_similar_fingerprints,
    cluster_by_simhash,
    simhashes,
)
from stallbook.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    reference_components,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def make_fingerprint_clusters(num_clusters: int, cluster_size: int) -> np.ndarray:
    """Generate distinct fingerprints within Hamming distance 6 of one of ``num_clusters`` random centres."""
    rng = Random(0)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for centre in centres * cluster_size
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@settings(max_examples=200)
@given(
    st.lists(
        st.text("aAÉ \t\n\x0b\x1c\xa0") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_simhashes_match_reference_implementation(texts):
    assert simhashes(pa.array(texts), 4).to_numpy().view(np.uint64).tolist() == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_fingerprint_clusters(30, 30)
    tree_ids = np.arange(len(fingerprints)) % 3
    pairs = [
        pair
        for batch in BKForest.grow(tree_ids, fingerprints).within(
            tree_ids, fingerprints ^ 1, radius
        )
        for pair in zip(*batch)
    ]
    is_match = (hamming_distance(fingerprints[:, None] ^ 1, fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pairs) == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**6, 5), (10**9, 15), (5 * 10**10, 35)]
)
def test_four_bit_flips_leave_at_least_one_mask_unaffected(fingerprints, tables):
    masks = block_masks(fingerprints, 4)
    assert len(masks) == tables
    for bits in combinations(range(48, 64), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_fingerprint_clusters(4, 300)
    edges = link_similar_fingerprints(
        make_df(spark, "fingerprint bigint", zip(fingerprints.tolist())),
        4,
        max_tree_nodes=16,
    ).collect()
    expected_edges = fingerprints[
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= 4)
    ].tolist()
    assert reference_components(fingerprints.tolist(), edges) == reference_components(
        fingerprints.tolist(), expected_edges
    )


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long_text = prose(1, 200_000)
    null_id_text = prose(2, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, None),
        (8, ""),
        (6, " \n"),
        (9, "A b"),
        (9, "A b"),
    ]
    rows += [
        (10, "a  B"),
        (None, null_id_text),
        (None, null_id_text),
        (3, "another text under a used id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "component_id")
    components = [3, 3, 3, 6, 6, 6, 9, 9, 9, None, None, 3]
    assert_rows(
        cluster_by_simhash(docs_df).drop("fingerprint"),
        [(row[0], component) for row, component in zip(rows, components)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [rows[i] for i in (1, 5, 6, 9, 11)]
    )
    assert_columns_preserved(deduped_df.drop("text").collect())


def test_drop_near_duplicates_shuffles_text_once(spark):
    docs_df = spark.range(50).selectExpr("id AS doc_id", "string(id % 7) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs_df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            deduped_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: plain_simhash(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_components(fingerprints, edges).items()
    ]
    assert_rows(simhash_dedup(spark, sample_dir), expected)
