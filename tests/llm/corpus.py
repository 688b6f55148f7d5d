"""Helpers for building small test corpora. All prose, junk and abusive text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import make_df

DOCS = "doc_id bigint, text string"
_SYLLABLES = "ka to mi re sun dal vé or li pen gu sha ne bo tri wen".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(WORDS))))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \t and\r\na\x0bbreak\x0c ",
    "Ünï ＣＯＤＥ ▁mark İ ß \N{NO-BREAK SPACE} x\N{IDEOGRAPHIC SPACE} \x00 \x1f \x85 🎁\U000e0041 �",
    "汉字没有空格かな",
    "it's <s> </s> <unk> <|endoftext|> <0x41> 12345",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "key doc digest fingerprint leader owner _spare0 _SPARE1 _shard given first bucket dotted.name".split()


def prose(seed: int, words: int) -> str:
    return " ".join(Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words))


def junk(seed: int, words: int) -> str:
    tokens = prose(seed, words).split()
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * words),
    ][seed % 3]


def documents(spark: SparkSession, rows: Iterable[tuple] | Mapping) -> DataFrame:
    return make_df(
        spark, DOCS, rows.items() if isinstance(rows, Mapping) else rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], lit("mine"))
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
