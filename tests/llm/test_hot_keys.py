from __future__ import annotations

from collections import Counter

import pytest

from stallbook.llm.hot_keys import find_hot_keys, skew_aware_lookup, count_by_key
from stallbook.llm.token_files import sort_into_shards
from tests.llm.corpus import documents
from tests.support.builders import make_df
from tests.support.compare import assert_rows

SKEWED_KEYS = [*[1] * 300, *[2] * 200, *[None] * 200, *range(3, 103)]


@pytest.mark.parametrize(
    ("bound", "frequent"),
    [(1, []), (3, [1]), (10, [1, 2, None]), (1000, set(SKEWED_KEYS))],
)
def test_skew_aware_lookup_matches_left_join_regardless_of_broadcast_keys(
    spark, bound, frequent
):
    df = make_df(spark, "place int, key int", enumerate(SKEWED_KEYS))
    lookup = {key: -key for key in range(1, 200, 2)}
    key_counts = count_by_key(df, "key")
    assert_rows(find_hot_keys(key_counts, bound), [(key,) for key in frequent])
    joined_df = skew_aware_lookup(
        df, key_counts, make_df(spark, "key int, fact int", lookup.items()), bound
    )
    assert_rows(
        joined_df.select("place", "fact"),
        [(i, lookup.get(key)) for i, key in enumerate(SKEWED_KEYS)],
    )


@pytest.mark.parametrize(("hot", "distinct"), [(2, 500), (None, 500), (2, 1)])
def test_hot_key_is_spread_across_shards_without_losing_rows(spark, hot, distinct):
    rows = [
        (1, "one"),
        (3, "three"),
        *((hot, f"text {i % distinct}") for i in range(500)),
    ]
    sharded_rows = (
        sort_into_shards(documents(spark, rows), 3)
        .selectExpr("*", "spark_partition_id() AS shard")
        .collect()
    )
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert max(Counter(row.shard for row in sharded_rows).values()) < 0.7 * len(rows)
