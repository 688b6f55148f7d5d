from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.embedding_dedup import SearchSettings, cluster_embeddings
from stallbook.llm.hnsw import build_graph
from stallbook.llm.queries import embedding_dedup
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support.compare import assert_rows


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(degree) - 1, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def make_noisy_copies(
    centres: np.ndarray, num_copies: int, noise: float, seed: int
) -> np.ndarray:
    repeated = np.repeat(centres, num_copies, axis=0)
    return repeated + noise * units(
        np.random.default_rng(seed).normal(size=repeated.shape)
    )


def test_hnsw_graph_is_layered_and_wider_beam_improves_recall():
    vectors, queries = np.split(
        units(np.random.default_rng(0).normal(size=(3300, 32))), [3000]
    )
    graph, leaders = build_graph(vectors, 8, 0.99)
    assert [len(layer) for layer in graph.layers] == [3000, 375, 46, 5] and (
        leaders == np.arange(3000)
    ).all()
    nearest = (queries @ vectors.T).argmax(axis=1)
    narrow_recall, wide_recall = (
        (graph.search(queries, beam)[:, 0] == nearest).mean() for beam in (2, 128)
    )
    assert narrow_recall < 0.7 and wide_recall > 0.97


def test_clusters_of_varying_density_match_brute_force(spark):
    centres = units(np.random.default_rng(1).normal(size=(900, 48)))
    angles = np.arange(12)[:, None] * 0.4
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    clusters = [
        make_noisy_copies(centres[[n]], size, noise, n)
        for n, (size, noise) in enumerate([(700, 0.1), (200, 0.33)])
    ]
    vectors = np.vstack(
        [
            centres,
            chain,
            *clusters,
            make_noisy_copies(centres[[2]], 300, 0, 0),
            make_noisy_copies(centres[3:50], 5, 0.2, 3),
        ]
    )
    result_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors)),
        settings=SearchSettings(first_shard_rows=150),
    )
    assert_rows(result_df, brute_force_dedup(vectors))


@pytest.mark.parametrize(
    ("min_recall", "expected"), [(0.0, (0, 0.9)), (0.98, (0.98, 1))]
)
def test_recall_check_widens_beam_when_pairs_near_threshold_are_missed(
    spark, min_recall, expected
):
    centres = units(np.random.default_rng(2).normal(size=(1500, 64)))
    vectors = np.vstack([centres, make_noisy_copies(centres, 1, 0.46, 3)])
    settings = SearchSettings(
        degree=4, beam=2, min_recall=min_recall, first_shard_rows=750
    )
    result_rows = sorted(
        cluster_embeddings(
            embeddings(spark, enumerate(vectors)), settings=settings
        ).collect()
    )
    degrees, true_degrees = (
        np.array([row[1] for row in rows])
        for rows in (result_rows, brute_force_dedup(vectors))
    )
    assert (degrees <= true_degrees).all() and expected[
        0
    ] <= degrees.sum() / true_degrees.sum() <= expected[1]


def test_handles_edge_case_vectors_and_ids(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
        [1.0],
    ]
    rows = [
        *enumerate(singletons),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [2.0, 2.1]),
        (22, [2.0, 2.1]),
    ]
    rows += [(None, [1.0, 1.0]), (23, [-1.0, -1.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None, 23]
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (22, 2, 20, False),
    ]
    assert_rows(
        cluster_embeddings(
            with_conflicting_columns(embeddings(spark, rows), "kept", "shard")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    assert_rows(
        embedding_dedup(spark, sample_dir),
        brute_force_dedup(np.array([row.embedding for row in rows])),
    )
