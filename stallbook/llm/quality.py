"""A document quality classifier on random-indexing word vectors (Kanerva et al., 2000).

Every word has a fixed sparse random index vector. A word's context vector is the sum of the index vectors of
its neighbours over the whole corpus, which takes one pass and no training. Context vectors are pooled per
document, and a two-layer network maps the pooled features to a probability, calibrated by temperature scaling
(Guo et al., "On calibration of modern neural networks", 2017). Tasks train the network on shards of the labelled
texts with periodic model averaging (Stich, "Local SGD converges fast and communicates little", 2019).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from stallbook.llm.arrays import (
    sizes_to_offsets,
    list_array,
    flatten_lists,
    segment_ids,
    sigmoid,
    steps,
)
from stallbook.llm.execution import (
    aggregate_text_counts,
    apply_text_kernel,
    aggregate_array,
    sanitize_text,
)
from stallbook.llm.frames import doc_id, deduplicate_labels
from stallbook.llm.texts import hashed_words
from stallbook.runtime import scratch_scope, materialize_to_parquet

# Signs of an index vector's non-zero entries. Each entry's position comes from one byte of the word's hash.
_SIGNS = (1, -1, 1, -1)
_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 0.01
_DECAY = 0.1
# Number of optimizer steps each shard runs between rounds of model averaging.
_LOCAL_STEPS = 200


def _hash_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (
        (hashes * np.uint64(0x9E3779B97F4A7C15) >> 32) * np.uint64(num_slots) >> 32
    ).astype(np.int64)


def _accumulate_context_vectors(contexts: np.ndarray, texts: pa.StringArray) -> None:
    """Add the index vectors of adjacent words to each word's row. Left and right neighbours use different vectors."""
    hashes, offsets = hashed_words(texts, verbatim=True)
    num_slots, dimensions = contexts.shape
    row_offsets = _hash_to_slots(hashes, num_slots) * dimensions
    positions = (
        hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 2, len(_SIGNS))
        .astype(np.uint16)
        * dimensions
        >> 8
    )
    left = np.flatnonzero(np.diff(segment_ids(offsets)) == 0)
    for row_starts, neighbours in (
        (row_offsets[left], positions[left + 1, 0]),
        (row_offsets[left + 1], positions[left, 1]),
    ):
        for sign, position in zip(_SIGNS, neighbours.T):
            np.add.at(contexts.reshape(-1), row_starts + position, sign)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def fit_word_vectors(
    docs: DataFrame, num_slots: int = 1 << 15, dimensions: int = 64
) -> np.ndarray:
    """Fit centred, unit-length context vectors on all documents. Hashing words into ``num_slots`` fixes the size.

    Case is preserved and punctuation runs count as words, because both are strong quality signals.
    """
    if not 0 < dimensions <= 256:
        raise ValueError("Word vectors can have up to 256 dimensions.")
    vectors = _normalize_rows(
        aggregate_text_counts(
            docs, _accumulate_context_vectors, (num_slots, dimensions)
        ).astype(np.float32)
    )
    seen = vectors.any(axis=1)
    vectors[seen] -= vectors.sum(axis=0) / max(seen.sum(), 1)
    return _normalize_rows(vectors)


def pooled_features(texts: pa.StringArray, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, plus length, diversity and repetition features."""
    hashes, offsets = hashed_words(texts, verbatim=True)
    keys = segment_ids(offsets) << 32 | _hash_to_slots(hashes, len(vectors))
    unique_keys, counts = np.unique(keys, return_counts=True)
    word_counts = np.diff(offsets)
    slots = unique_keys & 0xFFFFFFFF
    slot_offsets = np.searchsorted(unique_keys >> 32, np.arange(len(offsets)))
    weights = (counts / word_counts[unique_keys >> 32]).astype(np.float32)
    means, mean_squares = np.zeros((2, len(texts), vectors.shape[1]), np.float32)
    for i, (start, stop) in enumerate(pairwise(slot_offsets.tolist())):
        text_vectors = vectors.take(slots[start:stop], axis=0)
        means[i], mean_squares[i] = weights[start:stop] @ text_vectors, weights[
            start:stop
        ] @ (text_vectors * text_vectors)
    stds = np.sqrt(np.maximum(mean_squares - means * means, 0))
    stats = [
        np.linalg.norm(means, axis=1),
        np.log1p(word_counts),
        np.log1p(np.diff(slot_offsets)) - np.log1p(word_counts),
    ]
    repeat_counts = [
        np.bincount(keys[lag:][keys[lag:] == keys[:-lag]] >> 32, minlength=len(texts))
        for lag in (1, 2)
    ]
    return np.column_stack(
        [means, stds, *stats, *(repeat_counts / np.maximum(word_counts, 1))]
    ).astype(np.float32)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of ``parameters``."""
        inputs, hidden, logits = self.forward(features)
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, self.parameters[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(keepdims=True),
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(features)[2] / self.temperature)

    def viewing(self, flat_params: np.ndarray) -> MLPClassifier:
        """Return this network with its parameters replaced by zero-copy views of consecutive ``flat_params`` slices."""
        views = np.split(
            flat_params,
            sizes_to_offsets([param.size for param in self.parameters])[1:-1],
        )
        return replace(
            self,
            parameters=[
                view.reshape(param.shape) for view, param in zip(views, self.parameters)
            ],
        )


@dataclass(frozen=True)
class ShardedExamples:
    """``count`` labelled examples with ``width`` features each, serialized as one row of ``shards`` per shard."""

    shards: DataFrame
    count: int
    width: int

    def average(
        self, shard_fn: Callable, shape: tuple[int, ...], held_out: bool = False
    ) -> np.ndarray:
        """Run ``shard_fn(features, labels)`` per shard on the executors and return the mean weighted by shard size.

        Every fifth example of a shard is held out. ``held_out`` selects those examples instead of the training split.
        """
        num_examples = self.count

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for packed_features, packed_labels in zip(
                batch["features"], batch["labels"]
            ):
                labels = np.frombuffer(packed_labels.as_buffer(), np.int32)
                features = np.frombuffer(
                    packed_features.as_buffer(), np.float32
                ).reshape(len(labels), -1)
                split_mask = (np.arange(len(labels)) % 5 == 4) == held_out
                acc += (
                    len(labels)
                    / num_examples
                    * shard_fn(features[split_mask], labels[split_mask])
                )

        return aggregate_array(self.shards, accumulate, shape, np.float64)


def _serialize_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("digest")
    features = flatten_lists(shard["features"].combine_chunks())[0]
    return pa.table(
        {
            "features": [features.tobytes()],
            "labels": [shard["label"].to_numpy().tobytes()],
        }
    )


def build_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    vectors: Broadcast,
    rows_per_shard: int,
) -> ShardedExamples:
    """Deduplicate the labelled texts and hash-partition them into shards of about ``rows_per_shard`` examples.

    Features are pooled before the join with the labels, so raw text is never shuffled, whatever the label count.
    """

    def extract_features(texts):
        features = pooled_features(texts, vectors.value)
        return list_array(
            np.arange(len(texts) + 1) * features.shape[1], features.reshape(-1)
        )

    features_col = apply_text_kernel(
        docs.sparkSession, extract_features, "array<float>"
    ).alias("features")
    features_df = docs.select(
        doc_id().alias("doc_id"),
        xxhash64(sanitize_text()).alias("digest"),
        features_col,
    )
    labelled_df = features_df.join(
        deduplicate_labels(labels, [label_col]).toDF("doc_id", "label"), "doc_id"
    )
    distinct_df = materialize_to_parquet(
        labelled_df.groupBy("digest").agg(
            *(F.max(name).alias(name) for name in ("features", "label"))
        )
    )
    num_examples = distinct_df.count()
    num_shards = max(math.ceil(num_examples / rows_per_shard), 1)
    sharded_df = distinct_df.withColumn(
        "shard", pmod("digest", lit(num_shards))
    ).repartition(num_shards, "shard")
    packed_df = materialize_to_parquet(
        sharded_df.groupBy("shard").applyInArrow(
            _serialize_shard, "features binary, labels binary"
        )
    )
    return ShardedExamples(
        packed_df, num_examples, pooled_features(pa.array([""]), vectors.value).shape[1]
    )


def _feature_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    mean = features.mean(axis=0).astype(np.float64)
    return np.stack([mean, features.var(axis=0) + mean * mean])


def training_batches(
    random: np.random.Generator, num_examples: int, stretch: slice
) -> Iterator[np.ndarray]:
    """Return batch indices for the steps in ``stretch``. Examples that no step samples are appended so all are used."""
    sampled = deepcopy(random).integers(num_examples, size=(_STEPS, _BATCH))
    unsampled = np.flatnonzero(
        np.bincount(sampled.reshape(-1), minlength=num_examples) == 0
    )
    return map(
        np.append, sampled[stretch], np.array_split(unsampled, len(sampled[stretch]))
    )


def _run_adam_steps(
    network: MLPClassifier,
    state: np.ndarray,
    random: np.random.Generator,
    stretch: slice,
    features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Run the steps in ``stretch`` on one shard and return the new ``state``: the parameters and both Adam moments."""
    flat_params, first_moment, second_moment = state = state.copy()
    network = network.viewing(flat_params)
    for step, batch in enumerate(
        training_batches(random, len(labels), stretch), stretch.start + 1
    ):
        gradient = np.concatenate(
            network.gradients(features[batch], labels[batch]), axis=None
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        flat_params -= (
            _LEARNING_RATE * (1 - step / _STEPS) * (update + _DECAY * flat_params)
        )
    return state


def train_network(examples: ShardedExamples, hidden_size: int) -> MLPClassifier:
    """Train with AdamW on seeded mini-batches of every shard. With no examples, the network predicts 0.5."""
    random = np.random.default_rng(0)
    num_features = examples.width
    parameters = [
        random.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    ]
    if not examples.count:
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), parameters)
    mean, mean_squares = examples.average(_feature_moments, (2, num_features))
    variance = np.maximum(mean_squares - mean * mean, 0).astype(np.float32)
    network = MLPClassifier(
        mean.astype(np.float32), np.sqrt(variance) + 1e-2, parameters
    )
    flat_params = np.concatenate(parameters, axis=None)
    state = np.stack(
        [flat_params, np.zeros_like(flat_params), np.zeros_like(flat_params)]
    )
    for step_range in steps(_STEPS, _LOCAL_STEPS):
        state = examples.average(
            partial(_run_adam_steps, network, state, random, step_range), state.shape
        )
    return network.viewing(state[0])


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes held-out cross-entropy. Label smoothing keeps it away from zero."""
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(0.1, 10, 201)
    return float(
        min(
            temperatures,
            key=lambda t: np.sum(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_shard: int = 4096,
    hidden_size: int = 32,
) -> QualityModel:
    """Fit word vectors on all documents and train the classifier on the labelled ones.

    ``labels`` has a ``doc_id`` and the 0/1 column ``label_col``. Rows where either is null are ignored, and
    duplicate texts count once. Conflicting labels resolve to 1. A task trains on about ``rows_per_shard`` examples
    at a time. Every fifth example is held out to calibrate the temperature, which is the mean of the per-shard
    optima. If no document is labelled, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))
    with scratch_scope():
        examples = build_labelled_examples(
            docs, labels, label_col, vectors, rows_per_shard
        )
        network = train_network(examples, hidden_size)

        def calibrate(features: np.ndarray, held_out_labels: np.ndarray) -> float:
            return fit_temperature(network.forward(features)[2], held_out_labels)

        temperature = (
            examples.average(calibrate, (1,), held_out=True).item()
            if examples.count
            else 1.0
        )
    return QualityModel(vectors.value, replace(network, temperature=temperature))


def _quality_score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts):
        return pa.array(
            model_bc.value.network.probabilities(
                pooled_features(texts, model_bc.value.vectors)
            ).round(12)
        )

    return apply_text_kernel(docs.sparkSession, score, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed only from the full ``text``.

    Null text is scored as an empty string, with no words to pool. Rows are scored independently, so null ids and
    duplicate rows need no special handling, other columns pass through and there is no shuffle.
    """
    return docs.withColumn("score", _quality_score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at least ``min_score``, with all columns unchanged."""
    return docs.filter(_quality_score_column(docs, model) >= min_score)
