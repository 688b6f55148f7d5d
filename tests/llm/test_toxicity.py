"""The abusive texts in these tests are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from stallbook.llm.queries import toxicity
from stallbook.llm.toxicity import (
    NO_FOLD,
    SparseMatrix,
    fit_chain_classifiers,
    fit_toxicity_chain,
    score_toxicity,
    select_predictive_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows

LABELS = "doc_id bigint, rude int, menace int, toxic int"
RUDE = ["blockhead", "nitwit", "dolt"]
MENACE = ["smite", "clobber", "wallop"]


def make_labels(doc_id: int) -> tuple[int, int, int]:
    rude, menace = doc_id % 5 == 0, doc_id % 7 == 0
    return int(rude), int(menace), int(rude or menace)


def make_text(doc_id: int) -> str:
    rng, (rude, menace, _) = Random(doc_id), make_labels(doc_id)
    words = prose(doc_id, 30 + doc_id % 90).split()
    words += rng.choices(RUDE, k=2 * rude) + rng.choices(MENACE, k=2 * menace)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def chain(spark):
    docs_df = with_conflicting_columns(
        documents(spark, {doc_id: make_text(doc_id) for doc_id in range(800)}), "toxic"
    )
    rows = [(doc_id, *make_labels(doc_id)) for doc_id in range(700)]
    rows += [(doc_id, None, None, make_labels(doc_id)[2]) for doc_id in range(700, 800)]
    labels_df = make_df(
        spark, LABELS, [*rows, *rows[:9], (None, 1, 1, 1), (5000, 1, 1, 1)]
    )
    return fit_toxicity_chain(
        docs_df, labels_df, ["rude", "menace", "toxic"], {"doltish": ["dolt"]}
    )


def test_chain_learns_every_category_and_uses_earlier_predictions(spark, chain):
    holdout_df = documents(
        spark, {doc_id: make_text(doc_id) for doc_id in range(1000, 1500)}
    )
    scored_rows = score_toxicity(holdout_df, chain).collect()
    for index, column in enumerate(["p_rude", "p_menace", "p_toxic"]):
        assert (
            np.mean(
                [
                    (row[column] > 0.5) == make_labels(row.doc_id)[index]
                    for row in scored_rows
                ]
            )
            > 0.99
        )
    assert (
        np.mean([(row.p_doltish > 0.5) == ("dolt" in row.text) for row in scored_rows])
        > 0.99
    )
    assert list(chain.links) == ["doltish", "rude", "menace", "toxic"]
    assert (chain.links["toxic"].weights[-3:-1] > 1).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    rng = np.random.default_rng(0)
    dense = rng.random((400, 20)) < 0.3
    features = SparseMatrix(*np.nonzero(dense), np.ones(dense.sum()), dense.shape)
    folds = np.arange(400) % 4
    original_preds, flipped_preds = (
        fit_chain_classifiers(
            features, {"only": labels.astype(float)}, folds, lambda *_: np.arange(20)
        )[1]
        for labels in (dense[:, 0], dense[:, 0] ^ (folds == 0))
    )
    assert np.array_equal(original_preds[folds == 0], flipped_preds[folds == 0])
    assert not np.allclose(
        original_preds[folds == 1], flipped_preds[folds == 1], atol=0.1
    )


def test_feature_selection_excludes_held_out_fold(spark):
    rows = [
        ([7, 9] if fold == 0 else [9], fold, 1) for fold in range(2) for _ in range(30)
    ]
    train_df = make_df(
        spark,
        "words array<bigint>, fold int, toxic int",
        rows + [([1], n % 2, 0) for n in range(200)],
    )
    expected = [("toxic", NO_FOLD, [7, 9]), ("toxic", 0, [9]), ("toxic", 1, [7, 9])]
    assert_rows(select_predictive_words(train_df, ["toxic"], 2, 10), expected)


def test_scores_edge_cases_and_detects_abuse_at_end_of_long_text(spark, chain):
    long_text = prose(0, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text + " nitwit dolt" * 1000),
        *[(None, "BLOCKHEADS, dolt!")] * 2,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "p_toxic"), chain
    )
    assert scored_df.count() == len(rows)
    assert_rows(
        scored_df.filter("p_toxic > 0.5").select("doc_id"), [(21,), (None,), (None,)]
    )
    assert_columns_preserved(scored_df.drop("text").collect())


def test_handles_empty_labels_and_documents(spark):
    chain = fit_toxicity_chain(
        documents(spark, []), make_df(spark, LABELS, []), ["toxic"]
    )
    assert_rows(
        score_toxicity(documents(spark, {1: "dolt"}), chain), [(1, "dolt", 0.5)]
    )
    assert score_toxicity(documents(spark, []), chain).collect() == []


def test_sample_predictions_match_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "toxic = 1 AS known"
    )
    assert (
        toxicity(spark, sample_dir)
        .join(labels_df, "doc_id")
        .selectExpr("avg(int(toxic = known))")
        .first()[0]
        > 0.97
    )
