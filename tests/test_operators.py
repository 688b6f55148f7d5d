"""Compare the operators with brute-force results on skewed input."""

from __future__ import annotations
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from stallbook.operators import graph, joins, ordering
from stallbook.operators.page_rank import page_rank
from stallbook.reports.lookalikes import approx_nearest_skus
from stallbook.schemas import POSITION_HISTORY
from tests.support.builders import make_df
from tests.support.compare import assert_rows, collect_records, sql_records
from tests.support.naive import group_rows


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing, which would otherwise merge small input into a single partition."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


GROUPS = {"hot": range(300), None: range(90), "a": range(1), "z": range(7)}
GROUPED_ROWS = [(key, number) for key, numbers in GROUPS.items() for number in numbers]


@pytest.mark.parametrize("max_group_rows", [10, 1000], ids=["sliced", "windowed"])
def test_running_totals_and_lag(spark, many_slices, max_group_rows):
    df = make_df(
        spark,
        "key string, number bigint",
        Random(1).sample(GROUPED_ROWS, len(GROUPED_ROWS)),
    )
    amounts = {"place": lit(1), "total": col("number")}
    assert_rows(
        ordering.with_running_totals(df, ["key"], ["number"], amounts, max_group_rows),
        [
            (key, number, number + 1, sum(range(number + 1)))
            for key, number in GROUPED_ROWS
        ],
    )
    assert_rows(
        ordering.with_lag(df, ["key"], ["number"], "number", "before", max_group_rows),
        [(key, number, number - 1 if number else None) for key, number in GROUPED_ROWS],
    )


def test_global_running_totals_in_descending_order(spark, many_slices):
    totals_df = ordering.with_running_totals(
        spark.range(500), [], [desc("id")], {"total": col("id")}
    )
    assert_rows(totals_df, zip(range(499, -1, -1), accumulate(range(499, -1, -1))))


def make_token_sets() -> list[set[str]]:
    rng = Random(2)
    random_sets = [
        {*rng.sample("abcdefghijkl", rng.randint(1, 9)), "everywhere"}
        for _ in range(60)
    ]
    near_duplicates = [{"everywhere", "a", f"own {i}"} for i in range(30)]
    low_overlap = [{"everywhere", f"only {i}"} for i in range(10)]
    return [
        *random_sets,
        *near_duplicates,
        *low_overlap,
        {"everywhere"},
        {"everywhere"},
        {"alone"},
        {*map(str, range(400)), "a"},
    ]


def make_near_duplicates(count: int) -> np.ndarray:
    """Return a membership matrix of similar sets over 60 tokens, in clusters of ten near-duplicates."""
    rng = np.random.default_rng(7)
    return np.repeat(rng.random((count // 10, 60)) < 0.75, 10, axis=0) ^ (
        rng.random((count, 60)) < 0.03
    )


def test_approx_nearest_skus_reach_90_percent_of_optimal_similarity(spark, sample_dir):
    exact_jaccard = {
        (row["sku_a"], row["sku_b"]): row["jaccard"]
        for row in sql_records(sample_dir, "sku_overlaps")
    }
    actual = collect_records(approx_nearest_skus(spark, sample_dir))
    assert all(
        row["jaccard"] == exact_jaccard[row["sku"], row["neighbour_sku"]] >= 0.4
        for row in actual
    )
    for rows in group_rows(actual, "sku").values():
        rows.sort(key=lambda row: (-row["jaccard"], row["neighbour_sku"]))
        assert [row["neighbour_no"] for row in rows] == [1, 2, 3, 4, 5][: len(rows)]
    optimal = sql_records(sample_dir, "ideal_nearest_skus")
    assert (
        sum(row["jaccard"] for row in actual)
        >= 0.9 * sum(row["jaccard"] for row in optimal)
        > 0
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 20)
    sizes = {
        "hot": (120, 90),
        "wide": (1, 300),
        "tall": (300, 2),
        "plain": (2, 2),
        "unmatched": (50, 0),
        None: (9, 9),
    }
    left_df, right_df = (
        make_df(
            spark,
            f"key string, {name} int",
            [(key, n) for key, size in sizes.items() for n in range(size[side])],
        )
        for side, name in enumerate("ab")
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], how)
    assert_rows(joined_df, left_df.join(right_df, "key", how).collect())
    partition_counts = (
        joined_df.filter("key = 'hot'").groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 120 * 90 / 3


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    components_df = graph.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert_rows(
        components_df,
        [
            *((n, 0) for n in range(1, 200)),
            *((n, 1000) for n in [*range(1001, 1500), 2000]),
        ],
    )


def test_find_ancestors_on_deep_chain_ending_in_cycle(spark):
    parents_df = make_df(
        spark,
        "node int, parent int",
        [*((n, n + 1) for n in range(40)), (40, 38), (50, None)],
    )
    expected = [
        (node, ancestor) for node in range(41) for ancestor in range(min(node, 38), 41)
    ]
    assert_rows(graph.find_ancestors(parents_df), [*expected, (50, 50)])


def exact_page_rank(weights: np.ndarray) -> np.ndarray:
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.full(num_nodes, 0.15)
    )


def test_page_rank_with_hub_cycle_and_isolated_node(spark):
    weights = np.zeros((40, 40), int)
    weights[0, 1:39] = range(1, 39)
    weights[range(1, 30), 0] = 1
    weights[[35, 36, 37], [36, 37, 35]] = 5
    edges = [
        (node, target, int(weight))
        for (node, target), weight in np.ndenumerate(weights)
        if weight
    ]
    edges_df = make_df(spark, "node bigint, target bigint, weight bigint", edges)
    scores = page_rank(
        spark.range(40).toDF("node"), edges_df, edges_per_task=30
    ).collect()
    assert [row.strength for row in sorted(scores)] == pytest.approx(
        exact_page_rank(weights), rel=1e-6
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
