"""Tests for benchmark decontamination. The benchmark items and answers are synthetic."""

from __future__ import annotations

from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stallbook.llm import latent_space
from stallbook.llm.decontamination import (
    LeakSettings,
    NgramIndex,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from stallbook.llm.latent_space import (
    NO_TERM,
    Passages,
    fit_latent_space,
    explode_passages,
    compute_term_weights,
)
from stallbook.llm.queries import benchmark_decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows

ITEMS = "item_id bigint, text string"


def leaked_pairs(leaks_df) -> set[tuple]:
    return set(
        map(tuple, leaks_df.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    )


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        "swapped" if i % n == 1 else word for i, word in enumerate(text.split())
    )


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_recursive_reference(left, right):
    @cache
    def lcs(i: int, j: int) -> int:
        if not i or not j:
            return 0
        return (
            lcs(i - 1, j - 1) + 1
            if left[i - 1] == right[j - 1]
            else max(lcs(i - 1, j), lcs(i, j - 1))
        )

    assert lcs_length(left, right) == lcs(len(left), len(right))


def test_passages_overlap_and_cover_last_word():
    passages = Passages(pa.array([prose(0, size) for size in (0, 3, 8, 9, 16)]), 8)
    offsets = passages.starts - passages.word_bounds[passages.texts]
    assert list(zip(passages.texts, offsets)) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 0),
        (4, 4),
        (4, 8),
    ]


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = Random(0)
    texts = [
        " ".join(f"t{i % 6}w{rng.randrange(12)}" for _ in range(30)) for i in range(300)
    ]
    docs_df = documents(spark, enumerate(texts))
    passages = Passages(pa.array(texts), 16)
    weights, num_passages = compute_term_weights(docs_df, 16)
    has_term = (passages.terms[:, :, None] == passages.vocabulary()).any(axis=1)
    assert num_passages == len(has_term) and weights[NO_TERM] == 0
    assert np.allclose(
        weights[passages.vocabulary()],
        1 + np.log((1 + num_passages) / (1 + has_term.sum(axis=0))),
    )

    passages_df = explode_passages(docs_df, 16).withColumn("mass", lit(1).cast("float"))
    projected = fit_latent_space(
        passages_df, weights, passages.vocabulary(), 6
    ).project(passages.terms)
    tfidf = has_term * weights[passages.vocabulary()]
    singular_values = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), compute_uv=False
    )
    assert np.allclose(
        np.linalg.norm(projected, axis=0), singular_values[:6], rtol=0.01
    )


@pytest.mark.parametrize(
    "limit", [200, 1000], ids=["some terms paired", "all terms paired"]
)
def test_fit_with_corpus_statistics_matches_fit_on_all_passages(spark, limit):
    docs_df = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(prose(seed, seed % 90) for seed in range(400))]),
    )
    items = Passages(pa.array([prose(-1, 700)]), 16)
    (weights, num_passages), vocabulary = (
        compute_term_weights(docs_df, 16),
        items.vocabulary(),
    )
    passages_df = explode_passages(docs_df, 16).withColumn(
        "mass", lit(1 / num_passages).cast("float")
    )
    item_df = explode_passages(documents(spark, {1: prose(-1, 700)}), 16).withColumn(
        "mass", lit(0.01).cast("float")
    )
    background = latent_space.compute_corpus_statistics(
        docs_df, 16, weights, vocabulary, 1 / num_passages, limit
    )
    assert (
        background.rows.isEmpty() == (limit == 1000)
        and background.rows.count() < num_passages
    )
    actual = fit_latent_space(
        item_df, weights, vocabulary, 8, background=background
    ).project(items.terms)
    expected = fit_latent_space(
        item_df.union(passages_df), weights, vocabulary, 8
    ).project(items.terms)
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=1e-4)


def test_latent_space_matches_exact_svd_over_all_passages_of_large_corpus(
    spark, fitted_spaces
):
    rng = Random(0)
    words = [f"w{i}" for i in range(12)]
    item = " ".join(words)
    topics = (rng.sample(words, 4) + [f"own{i}"] for i in range(60))
    texts = [item, *(" ".join(rng.choices(topic, k=5000)) for topic in topics)]
    terms = Passages(pa.array(texts), 12).terms
    vocabulary = Passages(pa.array([item]), 12).vocabulary()
    corpus_terms = np.setdiff1d(terms, [NO_TERM])
    has_term = (terms[:, :, None] == corpus_terms).any(axis=1)
    tfidf = has_term * (1 + np.log((1 + len(has_term)) / (1 + has_term.sum(axis=0))))
    tfidf = (tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True))[
        :, np.isin(corpus_terms, vocabulary)
    ]
    axes = np.linalg.eigh(tfidf.T @ tfidf / len(tfidf) + np.outer(tfidf[0], tfidf[0]))[
        1
    ][:, -2:]
    leak_settings = LeakSettings(passage_words=12, rank=2)
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_df(spark, ITEMS, [(7, item)]),
        leak_settings,
    )
    assert leaked_pairs(leaks_df) == {(0, 7)}
    (space,) = fitted_spaces
    assert np.allclose(
        np.linalg.norm(space.project(terms), axis=1),
        np.linalg.norm(tfidf @ axes, axis=1),
        atol=1e-4,
    )


@pytest.mark.parametrize(
    "search", [LeakSettings(), LeakSettings(rank=96, block_bytes=40_000)]
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    items = {
        item_id: prose(9000 + item_id, 15 + item_id % 70) for item_id in range(300)
    }
    snippets = [
        *items.values(),
        *(replace_every_nth_word(text, 5).upper() for text in items.values()),
        *[""] * 600,
    ]
    snippets += [
        " ".join(reversed(items[69].split())),
        " ".join(items[69].split()[:12]),
    ]
    texts = {
        n: f"{prose(n, n % 50)} {snippet} {prose(5000 + n, 100)}"
        for n, snippet in enumerate(snippets)
    }
    detected = leaked_pairs(
        find_leaks(
            documents(spark, texts), make_df(spark, ITEMS, items.items()), search
        )
    )
    copies, paraphrases = (
        {(offset + item_id, item_id) for item_id in items} for offset in (0, 300)
    )
    copies.add((len(snippets) - 1, 69))
    assert copies <= detected <= copies | paraphrases
    assert len(detected & paraphrases) >= 0.97 * len(paraphrases)


def test_loose_paraphrase_is_flagged_only_when_answer_matches(spark):
    question = prose(1, 45)
    answer = "forty two zeppelins"
    texts = {
        1: f"{replace_every_nth_word(question, 3)} {answer}",
        2: f"{replace_every_nth_word(question, 3)} nine airships",
        3: question,
    }
    texts |= {doc_id: prose(doc_id, 200) for doc_id in range(10, 200)}
    benchmark_df = make_df(spark, f"{ITEMS}, answer string", [(7, question, answer)])
    assert leaked_pairs(find_leaks(documents(spark, texts), benchmark_df)) == {
        (1, 7),
        (3, 7),
    }


def test_handles_edge_case_documents_and_items(spark):
    item = prose(1, 30)
    benchmark_df = make_df(
        spark,
        ITEMS,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, item),
            (3, None),
            (4, ""),
            (5, "ka to"),
        ],
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ka to"),
        (20, prose(2, 50)),
        (20, prose(2, 50)),
    ]
    contaminated = [
        (20, item),
        (None, item),
        (21, item),
        (21, item),
        (22, f"{prose(3, 200_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean + contaminated), "leaks")
    leaks_df = find_leaks(docs_df, with_conflicting_columns(benchmark_df))
    expected = [(doc_id, []) for doc_id, _ in clean] + [
        (doc_id, [None, 1, 2]) for doc_id, _ in contaminated
    ]
    assert_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)
    assert_columns_preserved(leaks_df.drop("text").collect())
    cleaned_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows(cleaned_df.select("doc_id", "text"), clean)


def test_detects_full_and_partial_copies_of_long_item(spark):
    item = prose(1, 20_000)
    docs_df = documents(
        spark, {1: f"{prose(2, 777)} {item}", 2: item[:5000], 3: prose(3, 30_000)}
    )
    overlaps = dict(
        find_leaks(docs_df, make_df(spark, ITEMS, [(7, item)]))
        .select("doc_id", "leaks.overlap")
        .collect()
    )
    assert overlaps == {
        1: [1.0],
        2: [pytest.approx(len(item[:5000].split()) / 20_000, abs=1e-4)],
        3: [],
    }


def test_flags_all_ten_word_overlaps_but_no_nine_word_overlaps(spark):
    words = prose(1, 59).split()
    excerpts = {
        100 * size + i: " ".join(words[i : i + size])
        for size in (9, 10, 25, 40)
        for i in range(60 - size)
    }
    texts = {
        doc_id: f"{prose(doc_id, doc_id % 37)} quote {text} unquote {prose(-doc_id, 5)}"
        for doc_id, text in excerpts.items()
    }
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, ITEMS, [(7, " ".join(words)), (8, " ".join(words))])
    assert leaked_pairs(find_leaks(docs_df, benchmark_df)) == {
        (doc_id, item_id) for doc_id in texts if doc_id >= 1000 for item_id in (7, 8)
    }
    assert_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"),
        [(doc_id,) for doc_id in texts if doc_id < 1000],
    )


def test_ngrams_do_not_cross_text_or_item_boundaries():
    words = prose(1, 10).split()
    whole, halves = ([" ".join(words)], [" ".join(words[:5]), "", " ".join(words[5:])])
    whole, halves = (Passages(pa.array(texts), 32) for texts in (whole, halves))
    assert list(NgramIndex(whole, 10).matches(whole)) == [(0, 0, 0, 0)]
    assert not list(NgramIndex(whole, 10).matches(halves)) and not list(
        NgramIndex(halves, 10).matches(whole)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), make_df(spark, ITEMS, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    for items in ([], [(1, "?")]):
        assert_rows(
            find_leaks(documents(spark, {1: "text"}), make_df(spark, ITEMS, items)),
            [(1, "text", [])],
        )


def test_sample_matches_naive_substring_search(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"].upper() in (d["text"] or "").upper()
    }
    assert (
        expected
        and leaked_pairs(benchmark_decontamination(spark, sample_dir)) == expected
    )
