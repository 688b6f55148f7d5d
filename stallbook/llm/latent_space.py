"""TF-IDF passage vectors and their latent space, fitted by distributed randomized SVD (Halko et al., 2011).

A passage is a sliding window of words with 50% overlap. Words are hashed to a fixed number of term ids, and
term frequency is binary: a term counts once per passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from stallbook.llm.arrays import (
    sizes_to_offsets,
    list_array,
    flatten_lists,
    segment_ids,
    concat_ranges,
    runs,
    steps,
)
from stallbook.llm.execution import (
    make_text_accumulator,
    aggregate_text_counts,
    apply_text_kernel,
    aggregate_array,
    aggregate_slices,
    sanitize_text,
)
from stallbook.llm.texts import hashed_words
from stallbook.runtime import materialize_to_parquet

NUM_TERMS = 1 << 18
# Sentinel that pads short passages and replaces duplicate terms.
NO_TERM = NUM_TERMS
# Co-occurrence sums for this many terms take 66 MB per task.
MAX_PAIRED_TERMS = 4096
_TILE_SIZE = 128
_OVERSAMPLING = 10
_BATCH_ROWS = 256


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(NUM_TERMS - 1)).astype(np.int32)


class Passages:
    """The passages in a block of texts, each with its text index, start word position and row of term ids."""

    def __init__(self, texts: pa.StringArray, width: int) -> None:
        self.words, self.word_bounds = words, word_offsets = hashed_words(texts)
        stride, sizes = width // 2, np.diff(word_offsets)
        counts = np.where(sizes > 0, np.maximum(-((width - sizes) // stride), 0) + 1, 0)
        self.bounds = sizes_to_offsets(counts)
        self.texts = segment_ids(self.bounds)
        local_starts = np.minimum(
            stride * concat_ranges(np.zeros_like(counts), counts),
            np.maximum(sizes - width, 0)[self.texts],
        )
        self.starts, self.sizes = (
            word_offsets[self.texts] + local_starts,
            np.minimum(sizes, width)[self.texts],
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(to_term_ids(words), (0, width)), width
        )
        self.terms = terms = windows[self.starts]
        terms[np.arange(width) >= self.sizes[:, None]] = NO_TERM
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM

    def vocabulary(self) -> np.ndarray:
        return np.setdiff1d(self.terms, [NO_TERM])


def compute_term_weights(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return each term's passage-level IDF weight across all documents, and the total passage count."""

    def count_terms(counts: np.ndarray, texts: pa.StringArray) -> None:
        terms = Passages(texts, width).terms
        np.add.at(counts, terms[terms != NO_TERM], 1)
        counts[NO_TERM] += len(terms)

    counts = aggregate_text_counts(docs, count_terms, (NUM_TERMS + 1,))
    weights = 1 + np.log((1 + counts[NO_TERM]) / (1 + counts))
    weights[NO_TERM] = 0
    return weights.astype(np.float32), int(counts[NO_TERM])


def explode_passages(
    docs: DataFrame, width: int, filter_terms: np.ndarray | None = None
) -> DataFrame:
    """Return one row of ``terms`` per passage, optionally only for passages containing any of ``filter_terms``."""

    def split_passages(texts):
        passages = Passages(texts, width)
        terms = passages.terms
        keep_mask = (
            np.ones(len(terms), bool)
            if filter_terms is None
            else np.isin(terms, filter_terms, kind="table").any(axis=1)
        )
        rows = list_array(
            width * np.arange(keep_mask.sum() + 1), terms[keep_mask].reshape(-1)
        )
        return list_array(sizes_to_offsets(keep_mask)[passages.bounds], rows)

    passages_df = docs.select(
        apply_text_kernel(docs.sparkSession, split_passages, "array<array<int>>").alias(
            "passages"
        )
    )
    return passages_df.select(explode("passages").alias("terms"))


@dataclass(frozen=True)
class CorpusStatistics:
    """Precomputed corpus input for the SVD. Each passage is either aggregated into ``tiles`` or stored in ``rows``.

    For two ``paired`` terms, the co-occurrence matrix sums ``mass / norm**2`` over the passages containing both.
    The matrix is symmetric, so ``tiles`` stores the square blocks of its lower triangle in row-major order.
    """

    paired: np.ndarray
    tiles: DataFrame
    rows: DataFrame


def _accumulate_cooccurrences(
    sums: np.ndarray, indices: np.ndarray, sizes: np.ndarray, contributions: np.ndarray
) -> None:
    """Add each passage's contribution to the cell of every pair among its first ``sizes[i]`` ascending ``indices``."""
    order = np.argsort(-sizes)
    blocks, offsets = np.divmod(np.arange(indices.max(initial=0) + 1), _TILE_SIZE)
    row_starts = (blocks * (blocks + 1) // 2 * _TILE_SIZE + offsets) * _TILE_SIZE
    indices = np.ascontiguousarray(indices[order].T)
    contributions = contributions[order]
    columns = (blocks * _TILE_SIZE**2 + offsets).take(indices)
    for position in range(sizes.max(initial=0)):
        count = np.count_nonzero(sizes > position)
        cells = (
            row_starts.take(indices[position, :count]) + columns[: position + 1, :count]
        )
        np.add.at(sums, cells.reshape(-1), np.tile(contributions[:count], position + 1))


def compute_corpus_statistics(
    docs: DataFrame,
    width: int,
    weights: np.ndarray,
    vocabulary: np.ndarray,
    mass: float,
    max_paired: int = MAX_PAIRED_TERMS,
) -> CorpusStatistics:
    """Summarize all passages in ``docs``, each weighted by ``mass``, so SVD iterations need not reread the text.

    The SVD depends on passages only through their term co-occurrence sums. These are computed once for the
    ``max_paired`` most frequent vocabulary terms. Passages containing any other vocabulary term are kept as rows.
    """
    paired, rare_terms = np.split(
        vocabulary[np.argsort(weights[vocabulary], kind="stable")], [max_paired]
    )
    term_to_index = np.full(NUM_TERMS + 1, len(paired), np.int32)
    term_to_index[paired], term_to_index[rare_terms] = np.arange(len(paired)), -1

    def accumulate_passages(sums: np.ndarray, texts: pa.StringArray) -> None:
        terms = Passages(texts, width).terms
        indices = np.sort(term_to_index.take(terms), axis=1)
        can_aggregate = indices[:, 0] >= 0
        term_weights = weights.take(terms)
        indices = indices[can_aggregate]
        squared_norms = np.einsum("ij,ij->i", term_weights, term_weights)[can_aggregate]
        _accumulate_cooccurrences(
            sums,
            indices,
            (indices < len(paired)).sum(axis=1),
            mass / squared_norms.astype(np.float64),
        )

    shape = (math.comb(math.ceil(len(paired) / _TILE_SIZE) + 1, 2) * _TILE_SIZE**2,)
    tiles = aggregate_slices(
        docs.select(sanitize_text()),
        make_text_accumulator(accumulate_passages),
        shape,
        np.float64,
        _TILE_SIZE**2,
    )
    rows = explode_passages(docs, width, rare_terms).withColumn(
        "mass", lit(mass).cast("float")
    )
    return CorpusStatistics(
        paired,
        materialize_to_parquet(tiles),
        materialize_to_parquet(rows) if len(rare_terms) else rows.limit(0),
    )


@dataclass(frozen=True)
class LatentSpace:
    """A projection from terms to latent coordinates.

    ``places`` maps each term to its row of ``axes``, which is scaled by the term's weight. Out-of-vocabulary
    terms map past the last row.
    """

    weights: np.ndarray
    places: np.ndarray
    axes: np.ndarray

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.weights.take(terms), axis=1, keepdims=True)

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalized TF-IDF vectors into the latent space.

        Passages are processed in descending order of in-vocabulary term count so that padding can be skipped.
        """
        indices = np.sort(self.places.take(terms), axis=1)
        in_vocabulary = indices < len(self.axes)
        order = np.argsort(-in_vocabulary.sum(axis=1))
        result = np.empty((len(terms), self.axes.shape[1]), np.float32)
        for rows in (order[block] for block in steps(len(order), _BATCH_ROWS)):
            sums = np.zeros((len(rows), result.shape[1]), np.float32)
            for column, count in zip(
                indices[rows].T, np.trim_zeros(in_vocabulary[rows].sum(axis=0))
            ):
                sums[:count] += self.axes.take(column[:count], axis=0)
            result[rows] = sums
        result /= self.lengths(terms)
        return result


def _add_gram_product(
    total: np.ndarray, batch: pa.RecordBatch, shared: Broadcast
) -> None:
    """Accumulate this batch's part of ``transpose(A) @ A @ Q`` into ``total``, where ``Q`` is the current basis."""
    space = shared.value
    terms = flatten_lists(batch["terms"])[0].reshape(len(batch), -1)
    projected = space.project(terms) * (
        batch["mass"].to_numpy()[:, None] / space.lengths(terms)
    )
    rows, columns = np.nonzero(space.places[terms] < len(total))
    order = np.argsort(term_ids := terms[rows, columns])
    rows, term_ids = rows[order], term_ids[order]
    for run in runs(term_ids):
        total[space.places[term_ids[run.start]]] += space.weights[
            term_ids[run.start]
        ] * projected[rows[run]].sum(axis=0)


def _add_tile_product(
    total: np.ndarray, batch: pa.RecordBatch, shared: Broadcast, paired: np.ndarray
) -> None:
    """Like ``_add_gram_product``, for passages pre-aggregated into tiles. Applies each tile and its transpose."""
    space = shared.value
    blocks = [paired[block] for block in steps(len(paired), _TILE_SIZE)]
    tile_coords = np.transpose(np.tril_indices(len(blocks)))
    for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
        row, column = tile_coords[start // _TILE_SIZE**2]
        tile = np.frombuffer(cells.as_buffer()).reshape(_TILE_SIZE, _TILE_SIZE)[
            : len(blocks[row]), : len(blocks[column])
        ]
        transposed = np.tril(tile, -1).T if row == column else tile.T
        for row_terms, submatrix, column_terms in (
            (blocks[row], tile, blocks[column]),
            (blocks[column], transposed, blocks[row]),
        ):
            total[space.places[row_terms]] += space.weights[row_terms, None] * (
                submatrix @ space.axes[space.places[column_terms]]
            )


def fit_latent_space(
    passages: DataFrame,
    weights: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    power_iterations: int = 2,
    background: CorpusStatistics | None = None,
) -> LatentSpace:
    """Compute the top right singular vectors of the passages' TF-IDF matrix, restricted to ``vocabulary`` columns.

    ``passages`` has ``terms`` and a float ``mass``, the squared row weight. The matrix stays distributed: each
    iteration broadcasts the current basis and sums the per-task products, both of which have one row per
    vocabulary term. Passages in ``background`` are treated as additional rows of the same matrix.
    """
    inputs = [
        (
            passages.unionByName(background.rows) if background else passages,
            _add_gram_product,
        )
    ]
    if background:
        inputs.append(
            (background.tiles, partial(_add_tile_product, paired=background.paired))
        )
    term_to_index = np.full(NUM_TERMS + 1, len(vocabulary), np.int32)
    term_to_index[vocabulary] = np.arange(len(vocabulary))

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            weights,
            term_to_index,
            np.ascontiguousarray(weights[vocabulary, None] * basis, np.float32),
        )

    def compute_gram_product(basis: np.ndarray) -> np.ndarray:
        broadcast_space = passages.sparkSession.sparkContext.broadcast(
            build_space(basis)
        )
        product = sum(
            aggregate_array(
                df, partial(accumulate, shared=broadcast_space), basis.shape, np.float32
            )
            for df, accumulate in inputs
        )
        broadcast_space.unpersist()
        return product

    basis = np.random.default_rng(0).normal(
        size=(len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary)))
    )
    for _ in range(power_iterations):
        basis = np.linalg.qr(compute_gram_product(basis))[0]
    eigenvectors = np.linalg.eigh(basis.T @ compute_gram_product(basis))[1]
    return build_space(basis @ eigenvectors[:, ::-1][:, :rank])
