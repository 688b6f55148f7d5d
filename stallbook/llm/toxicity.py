"""Predict toxicity categories with a chain of linear classifiers (Read et al., "Classifier chains", 2011).

Each classifier is a logistic regression on a document's words and stems, plus the probabilities predicted by
the preceding classifiers. Training uses their out-of-fold probabilities, so the learned weights reflect how
well those predictions generalize to unseen documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
)

from stallbook.llm.arrays import (
    list_array,
    flatten_lists,
    segment_ids,
    sigmoid,
    struct_array,
)
from stallbook.llm.execution import apply_text_kernel
from stallbook.llm.frames import sample_labelled_texts, with_struct_fields
from stallbook.llm.texts import hashed_words, hashed_words_and_stems
from stallbook.operators.ordering import top_per_group
from stallbook.runtime import materialize_to_parquet

# Common abusive English words by category. Used only to split a coarse label's toxic examples into categories.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": (
        "destroy",
        "hurt",
        "kill",
        "murder",
        "punch",
        "shoot",
        "stab",
        "strangle",
    ),
}
# Sentinel for the held-out fold when a classifier is trained on all folds.
NO_FOLD = -1
# Feature selection thresholds: minimum document frequency, and minimum z-score toward the positive class.
_MIN_TEXTS, _MIN_EVIDENCE = 3, 4.0
_L2_PENALTY = 0.1
# A word's prefix is also a feature, so the model generalizes to other inflections of the word.
_STEM_LENGTH = 5


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def of_columns(self, selected: np.ndarray) -> SparseMatrix:
        column_map = np.full(self.shape[1], -1, np.int32)
        column_map[selected] = np.arange(len(selected))
        entries = np.flatnonzero((column_map >= 0)[self.columns])
        return SparseMatrix(
            self.rows[entries],
            column_map[self.columns[entries]],
            self.values[entries],
            (self.shape[0], len(selected)),
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression for one category.

    ``weights`` has one entry for each of ``words``, one for their L2 norm, one per preceding category, and the bias.
    """

    words: np.ndarray
    weights: np.ndarray

    def predict(self, features: SparseMatrix, chain_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_classifier_inputs(features, self.words, chain_probs).times(
                self.weights
            )
        )


@dataclass(frozen=True)
class ToxicityChain:
    vocabulary: pd.Index
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.StringArray) -> dict[str, np.ndarray]:
        features = _word_features(texts, self.vocabulary)
        chain_probs = np.empty((len(texts), 0))
        for classifier in self.links.values():
            chain_probs = np.column_stack(
                [chain_probs, classifier.predict(features, chain_probs)]
            )
        return dict(zip(self.links, chain_probs.T.copy()))


def _word_features(texts: pa.StringArray, vocabulary: pd.Index) -> SparseMatrix:
    """Return square-root term frequencies. Text length is smoothed to avoid extreme values for short texts."""
    hashes, offsets = hashed_words_and_stems(texts, _STEM_LENGTH)
    word_indices = vocabulary.get_indexer(hashes.view(np.int64))
    packed_coords, counts = np.unique(
        (segment_ids(offsets) << 32 | word_indices)[word_indices >= 0],
        return_counts=True,
    )
    rows = packed_coords >> 32
    values = np.sqrt(counts / (1 + np.diff(offsets)[rows] / 300))
    return SparseMatrix(
        rows,
        packed_coords.astype(np.int32),
        values.astype(np.float32),
        (len(texts), len(vocabulary)),
    )


def _build_classifier_inputs(
    features: SparseMatrix, word_indices: np.ndarray, chain_probs: np.ndarray
) -> SparseMatrix:
    """Build the design matrix from the selected word features, their L2 norm, ``chain_probs`` and a bias column.

    The norm lets rare words benefit from a weight learned across all selected words.
    """
    sparse = features.of_columns(word_indices)
    l2_norms = np.sqrt(np.bincount(sparse.rows, sparse.values**2, len(chain_probs)))
    dense = np.column_stack([l2_norms, chain_probs, np.ones(len(chain_probs))])
    rows, columns = np.indices(dense.shape).reshape(2, -1)
    coo_arrays = (
        np.concatenate(parts)
        for parts in zip(sparse, (rows, len(word_indices) + columns, dense.reshape(-1)))
    )
    return SparseMatrix(*coo_arrays, (len(dense), len(word_indices) + dense.shape[1]))


def _fit_logistic_regression(
    inputs: SparseMatrix, is_positive: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized weights on the rows in ``train_mask`` using the Newton conjugate gradient method."""
    inputs_t = inputs.transposed()
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        probs = sigmoid(inputs.times(weights))
        curvature = train_mask * probs * (1 - probs)
        direction = residual = (
            inputs_t.times(train_mask * (is_positive - probs)) - _L2_PENALTY * weights
        )
        if (initial_sq_norm := residual @ residual) < 1e-4:
            break
        while (sq_norm := residual @ residual) > 1e-3 * initial_sq_norm:
            hessian_product = (
                inputs_t.times(curvature * inputs.times(direction))
                + _L2_PENALTY * direction
            )
            step = sq_norm / (direction @ hessian_product)
            weights = weights + step * direction
            residual = residual - step * hessian_product
            direction = residual + (residual @ residual) / sq_norm * direction
    return weights


def _fit_classifier(
    features: SparseMatrix,
    chain_probs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    word_indices: np.ndarray,
) -> CategoryClassifier:
    inputs = _build_classifier_inputs(features, word_indices, chain_probs)
    return CategoryClassifier(
        word_indices,
        _fit_logistic_regression(inputs, labels == 1, train_mask & ~np.isnan(labels)),
    )


def fit_chain_classifiers(
    features: SparseMatrix,
    labels: Mapping[str, np.ndarray],
    fold_ids: np.ndarray,
    get_word_indices: Callable[[str, int], np.ndarray],
) -> tuple[dict[str, CategoryClassifier], np.ndarray]:
    """Fit classifiers in the order of ``labels`` and return them with each row's out-of-fold probabilities.

    ``get_word_indices(category, fold)`` returns the feature columns a classifier may use when that fold is held out.
    """
    classifiers = {}
    chain_probs = np.empty((len(fold_ids), 0))
    for name, targets in labels.items():
        classifiers[name] = _fit_classifier(
            features,
            chain_probs,
            targets,
            fold_ids != NO_FOLD,
            get_word_indices(name, NO_FOLD),
        )
        oof_probs = np.empty(len(fold_ids))
        for fold in np.unique(fold_ids).tolist():
            classifier = _fit_classifier(
                features,
                chain_probs,
                targets,
                fold_ids != fold,
                get_word_indices(name, fold),
            )
            oof_probs[fold_ids == fold] = classifier.predict(features, chain_probs)[
                fold_ids == fold
            ]
        chain_probs = np.column_stack([chain_probs, oof_probs])
    return classifiers, chain_probs


def select_predictive_words(
    examples: DataFrame, categories: Sequence[str], num_folds: int, max_words: int
) -> DataFrame:
    """Select the words most associated with the positive class, per ``category`` and held-out fold (``without``).

    ``examples`` has distinct ``words``, a ``fold`` and the label columns. Words are ranked by a two-proportion
    z-test. Selection runs once on all rows (``NO_FOLD``) and again for each fold, since reusing the selection
    from all rows would leak the held-out labels.
    """
    category_folds = list(product(categories, [NO_FOLD, *range(num_folds)]))
    count_exprs = [
        count_if((col(name) == label) & (col("fold") != held_out_fold)).alias(
            f"n{index}_{label}"
        )
        for index, (name, held_out_fold) in enumerate(category_folds)
        for label in (0, 1)
    ]
    class_counts = examples.agg(*count_exprs).first()

    def compute_z_score(index: int) -> Column:
        (neg_count, pos_count), (neg_total, pos_total) = zip(
            *((col(f"n{index}_{n}"), class_counts[f"n{index}_{n}"]) for n in (0, 1))
        )
        if not neg_total or not pos_total:
            return lit(0.0)
        pooled = (pos_count + neg_count + 0.5) / (pos_total + neg_total + 1)
        return (pos_count / pos_total - neg_count / neg_total) / sqrt(
            pooled * (1 - pooled) * (1 / pos_total + 1 / neg_total)
        )

    z_scores = [
        struct(
            lit(name).alias("category"),
            lit(held_out_fold).alias("without"),
            compute_z_score(index).alias("evidence"),
        )
        for index, (name, held_out_fold) in enumerate(category_folds)
    ]
    occurrences = examples.select(explode("words").alias("word"), "fold", *categories)
    frequent_words = (
        occurrences.groupBy("word")
        .agg(count("*").alias("texts"), *count_exprs)
        .where(f"texts >= {_MIN_TEXTS}")
    )
    significant_words = frequent_words.select("word", inline(array(*z_scores))).where(
        f"evidence >= {_MIN_EVIDENCE}"
    )
    top_words = top_per_group(
        significant_words,
        ["category", "without"],
        [desc("evidence"), "word"],
        max_words,
        "place",
    )
    return top_words.groupBy("category", "without").agg(
        sort_array(collect_list("word")).alias("words")
    )


def _prepare_examples(
    sample: DataFrame,
    num_folds: int,
    coarse_label: str,
    seed_words: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add distinct ``words``, a ``fold``, and fine-grained labels derived from ``coarse_label`` and ``seed_words``."""

    def hash_words(texts):
        hashes, offsets = hashed_words_and_stems(texts, _STEM_LENGTH)
        return list_array(offsets, hashes.view(np.int64))

    def derive_label(words: Sequence[str]) -> Column:
        seed_hashes = (
            hashed_words(pa.array(words, pa.string()))[0].view(np.int64).tolist()
        )
        return col(coarse_label) * arrays_overlap(
            "words", lit(seed_hashes).cast("array<long>")
        ).cast("int")

    words = array_distinct(
        apply_text_kernel(sample.sparkSession, hash_words, "array<long>")
    )
    examples = sample.withColumns(
        {"words": words, "fold": pmod("digest", lit(num_folds))}
    )
    return examples.withColumns(
        {name: derive_label(seeds) for name, seeds in seed_words.items()}
    )


def _collect_features(
    sample: DataFrame, vocabulary: pd.Index
) -> tuple[SparseMatrix, pa.Table]:
    """Collect the sample's feature matrix and non-text columns to the driver, in the same row order."""
    spark = sample.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def extract_features(texts):
        features = _word_features(texts, broadcast_vocabulary.value)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return struct_array(
            _words=list_array(offsets, features.columns),
            _values=list_array(offsets, features.values),
        )

    with_features = with_struct_fields(
        sample,
        apply_text_kernel(
            spark, extract_features, "_words array<int>, _values array<float>"
        ),
    )
    table = with_features.drop("text").toArrow().sort_by("digest")
    (columns, offsets), (values, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("_words", "_values")
    )
    features = SparseMatrix(
        segment_ids(offsets).astype(np.int32),
        columns,
        values,
        (len(table), len(vocabulary)),
    )
    return features, table.drop_columns(["_words", "_values"])


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    seed_words: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = 16_000,
    num_folds: int = 4,
    max_words: int = 2048,
) -> ToxicityChain:
    """Fit a classifier chain on at most ``max_rows`` labelled documents, in the order of ``categories``.

    ``labels`` has a ``doc_id`` and a 0/1 column per category. A null label excludes the row from that classifier
    only. For coarse labels, ``seed_words`` defines finer categories at the start of the chain: a positive example
    of the last category belongs to each one whose seed words it contains. Texts are deduplicated to prevent
    leakage across folds. Feature selection runs in Spark, keeping at most ``max_words`` words per classifier, and
    only those features are collected. If there are no labelled documents, every probability is 0.5.
    """
    sample = sample_labelled_texts(docs, labels, categories, max_rows)
    names = [*(seed_words or {}), *categories]
    examples = materialize_to_parquet(
        _prepare_examples(sample, num_folds, categories[-1], seed_words or {})
    )
    selected_words = {
        row[:2]: row.words
        for row in select_predictive_words(
            examples, names, num_folds, max_words
        ).collect()
    }
    vocabulary = pd.Index(
        sorted({word for words in selected_words.values() for word in words}),
        dtype=np.int64,
    )
    features, table = _collect_features(examples.drop("words"), vocabulary)

    def get_word_indices(category: str, held_out_fold: int) -> np.ndarray:
        return vocabulary.get_indexer(
            np.array(selected_words.get((category, held_out_fold), []), np.int64)
        )

    targets = {name: table[name].cast(pa.float64()).to_numpy() for name in names}
    return ToxicityChain(
        vocabulary,
        fit_chain_classifiers(
            features, targets, table["fold"].to_numpy(), get_word_indices
        )[0],
    )


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a ``p_<category>`` probability column for each classifier in the chain, using only the full ``text``.

    A null or empty text scores the same as a text with no vocabulary words. Rows are scored independently, so
    null ids and duplicates need no special handling, other columns pass through, and there is no shuffle.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(texts):
        return struct_array(
            **{
                f"p_{name}": probs
                for name, probs in broadcast_chain.value.predict(texts).items()
            }
        )

    fields = ", ".join(f"`p_{name}` double" for name in chain.links)
    return with_struct_fields(
        docs, apply_text_kernel(docs.sparkSession, predict, f"struct<{fields}>")
    )
