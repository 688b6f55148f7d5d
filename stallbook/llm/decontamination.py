"""Benchmark decontamination: detect copied or paraphrased benchmark items using latent semantic retrieval.

Each document passage is projected into a latent space and compared with the benchmark passages by cosine
similarity. Candidates are verified on the surrounding text by word-level longest common subsequence and answer
overlap. A short excerpt may not be similar to any passage, so exact word n-gram matches are also looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from stallbook.llm.arrays import concat_ranges, run_start_mask, steps
from stallbook.llm.execution import apply_text_kernel, sanitize_text
from stallbook.llm.frames import doc_key, unused_column_name, left_join_as_struct
from stallbook.llm.latent_space import (
    LatentSpace,
    Passages,
    compute_corpus_statistics,
    fit_latent_space,
    explode_passages,
    compute_term_weights,
    to_term_ids,
)
from stallbook.llm.texts import hashed_words
from stallbook.runtime import scratch_scope, materialize_to_parquet

_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64()}
    | dict.fromkeys(["overlap", "answer_overlap", "cosine"], pa.float64())
)
_LEAKS_SCHEMA = (
    "array<struct<item_id long, overlap double, answer_overlap double, cosine double>>"
)
_MAX_MATRIX_CELLS = 1 << 20
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    The latent space has ``rank`` dimensions and is fitted on all benchmark and corpus passages, with equal
    total weight for the two sets. A passage is a candidate if its cosine similarity is at least ``min_similarity``
    times that of a verbatim copy. The benchmark is searched in blocks of about ``block_bytes`` to bound the
    broadcast size.

    An item has leaked if a ``copy_overlap`` fraction of its words, and at least ``min_words``, appear in order
    around a candidate. The required fraction drops to ``paraphrase_overlap`` if the weighted overlap with the
    answer is at least ``answer_overlap``. An exact match of ``run_words`` consecutive words also counts as a
    leak, regardless of the item's length.
    """

    passage_words: int = 32
    rank: int = 256
    min_similarity: float = 0.4
    block_bytes: int = 1 << 19
    min_words: int = 6
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    answer_overlap: float = 0.6
    run_words: int = 10


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, bit-parallel over ``left`` (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, in order of start position."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return hashes


def _unique_pair_indices(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct pair, sorted by ``major`` and then ``minor``."""
    order = np.lexsort((minor, major))
    return order[run_start_mask(major[order], minor[order])]


def _find_passage_index(starts: np.ndarray, word_position: int) -> int:
    return int(np.searchsorted(starts, word_position, "right")) - 1


class NgramIndex:
    """Index of the word n-grams in benchmark items. A hash-prefix filter rejects most non-matches before lookup."""

    def __init__(self, items: Passages, length: int) -> None:
        self.length = length
        hashes = _ngram_hashes(items.words, length)
        self.hashes, self.items, self.starts = self._distinct(
            items, hashes, np.arange(len(hashes))
        )
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> (64 - _FILTER_BITS)] = True

    def _distinct(
        self, passages: Passages, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hash, text index and start of each n-gram, deduplicated per text and sorted by hash.

        N-grams that cross a text boundary are dropped.
        """
        text_indices = np.searchsorted(passages.word_bounds, starts, "right") - 1
        in_bounds = starts + self.length <= passages.word_bounds[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        first = _unique_pair_indices(hashes[starts], text_indices)
        return hashes[starts[first]], text_indices[first], starts[first]

    def matches(self, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
        """Return each (text, item) pair that shares an n-gram, with one match's word position on each side."""
        hashes = _ngram_hashes(passages.words, self.length)
        candidate_starts = np.flatnonzero(self.filter[hashes >> (64 - _FILTER_BITS)])
        hashes, texts, starts = self._distinct(passages, hashes, candidate_starts)
        low, high = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        texts = np.repeat(texts, high - low)
        starts = np.repeat(starts, high - low)
        hits = concat_ranges(low, high - low)
        first = _unique_pair_indices(texts, self.items[hits])
        return zip(
            texts[first],
            self.items[hits[first]],
            starts[first],
            self.starts[hits[first]],
        )


class BenchmarkIndex:
    """Search index for one block of benchmark items, with passages stored as unit vectors in a latent space."""

    def __init__(
        self,
        items: pa.Table,
        passages: Passages,
        space: LatentSpace,
        settings: LeakSettings,
    ) -> None:
        self.space = space
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.words = np.split(passages.words, passages.word_bounds[1:-1])
        answers, bounds = hashed_words(
            items["answer"].combine_chunks().cast(pa.string())
        )
        self.answers = [
            answer if len(answer) else words[-math.ceil(len(words) / 4) :]
            for answer, words in zip(np.split(answers, bounds[1:-1]), self.words)
        ]
        self.items = passages.texts
        self.offsets = passages.starts - passages.word_bounds[passages.texts]
        self.starts = passages.starts
        self.runs = NgramIndex(passages, settings.run_words)
        projected = space.project(passages.terms)
        norms = np.maximum(np.linalg.norm(projected, axis=1), 1e-9)
        self.directions = (projected / norms[:, None]).T.copy()
        verbatim_cosines = norms * np.sqrt(passages.sizes / settings.passage_words)
        self.min_cosines = (settings.min_similarity * verbatim_cosines).astype(
            np.float32
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, benchmark passage, cosine) for each pair that meets the latent similarity threshold."""
        for block in steps(
            len(passages.terms), _MAX_MATRIX_CELLS // max(self.directions.shape)
        ):
            cosines = self.space.project(passages.terms[block]) @ self.directions
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= self.min_cosines), len(self.items)
            )
            yield from zip(
                (block.start + rows).tolist(),
                columns.tolist(),
                cosines[rows, columns].tolist(),
            )

    def nearby(
        self, passages: Passages, text: int, item: int, item_start: int
    ) -> np.ndarray:
        """Return the window of a text's words that covers an item aligned at ``item_start``, plus a margin."""
        item_length = len(self.words[item])
        margin = self.settings.passage_words + item_length // 4
        start = max(item_start - margin, passages.word_bounds[text])
        stop = min(
            item_start + item_length + len(self.answers[item]) + margin,
            passages.word_bounds[text + 1],
        )
        return passages.words[start:stop]

    def verify(
        self, item: int, window: np.ndarray, has_run: bool = False
    ) -> tuple[float, float] | None:
        """Return the item and answer overlap ratios if ``window`` leaks the item, otherwise None.

        ``has_run`` indicates that an exact n-gram match was found, which bypasses the overlap ratio thresholds.
        """
        settings = self.settings
        words = self.words[item]
        answer = self.answers[item]
        min_length = (
            settings.run_words
            if has_run
            else max(settings.min_words, settings.paraphrase_overlap * len(words))
        )
        if (
            len(window) < min_length
            or (match_length := lcs_length(words.tolist(), window.tolist()))
            < min_length
        ):
            return None
        in_window = list(map(set(window.tolist()).__contains__, answer.tolist()))
        answer_overlap = float(
            np.average(in_window, weights=self.space.weights[to_term_ids(answer)])
        )
        is_leak = (
            has_run
            or match_length >= settings.copy_overlap * len(words)
            or answer_overlap >= settings.answer_overlap
        )
        return (
            (match_length / len(words), round(answer_overlap, 4)) if is_leak else None
        )

    def leaks(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's leaked items with their best scores. Similarly aligned candidates are verified once."""
        passages = Passages(texts, self.settings.passage_words)
        best_scores = [{} for _ in range(len(texts))]
        cache = {}
        for row, query, cosine in self.candidates(passages):
            text, item = passages.texts[row], self.items[query]
            item_length = len(self.words[item])
            item_start = passages.starts[row] - self.offsets[query]
            if (
                cache_key := (text, item, item_start // (1 + item_length // 8))
            ) not in cache:
                cache[cache_key] = self.verify(
                    item, self.nearby(passages, text, item, item_start)
                )
            if overlaps := cache[cache_key]:
                best_scores[text][item] = max(
                    best_scores[text].get(item, ()), (*overlaps, round(cosine, 3))
                )
        for text, item, start, benchmark_start in self.runs.matches(passages):
            if item in best_scores[text]:
                continue
            row = _find_passage_index(passages.starts, start)
            query = _find_passage_index(self.starts, benchmark_start)
            item_start = start - (
                benchmark_start - self.starts[query] + self.offsets[query]
            )
            if overlaps := self.verify(
                item, self.nearby(passages, text, item, item_start), has_run=True
            ):
                cosine = (
                    self.space.project(passages.terms[row : row + 1])[0]
                    @ self.directions[:, query]
                )
                best_scores[text][item] = (*overlaps, round(float(cosine), 3))
        results = [
            [(self.item_ids[item], *scores) for item, scores in by_item.items()]
            for by_item in best_scores
        ]
        return pa.array(results, pa.list_(_LEAK_ARROW_TYPE))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    item_id = col("item_id").cast("long").alias("item_id")
    items = benchmark.select(
        item_id, sanitize_text().alias("text"), answer.alias("answer")
    ).distinct()
    total_bytes = (
        items.selectExpr("sum(octet_length(text) + octet_length(answer) + 8)").first()[
            0
        ]
        or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.filter(f"pmod(xxhash64(item_id, text, answer), {num_blocks}) = {block}")
        for block in range(num_blocks)
    ]


def _search_block(
    docs: DataFrame,
    items: DataFrame,
    weights: np.ndarray,
    total: int,
    settings: LeakSettings,
) -> DataFrame | None:
    spark, table = docs.sparkSession, items.toArrow()
    passages = Passages(
        table["text"].combine_chunks().cast(pa.string()), settings.passage_words
    )
    if not len(passages.terms):
        return None
    passages_df = explode_passages(items, settings.passage_words).withColumn(
        "mass", lit(1 / len(passages.terms)).cast("float")
    )
    vocabulary = passages.vocabulary()
    with scratch_scope():
        background = compute_corpus_statistics(
            docs, settings.passage_words, weights, vocabulary, 1 / max(total, 1)
        )
        space = fit_latent_space(
            materialize_to_parquet(passages_df),
            weights,
            vocabulary,
            settings.rank,
            background=background,
        )
    index = spark.sparkContext.broadcast(
        BenchmarkIndex(table, passages, space, settings)
    )
    leaks = apply_text_kernel(
        spark, lambda texts: index.value.leaks(texts), _LEAKS_SCHEMA
    )
    leaks_df = materialize_to_parquet(
        docs.select(doc_key().alias("doc"), leaks.alias("leaks")).filter(
            "size(leaks) > 0"
        )
    )
    index.unpersist()
    return leaks_df


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return ``doc`` and ``leaks`` for contaminated documents, one row per input row and matching benchmark block."""
    weights, total = compute_term_weights(docs, settings.passage_words)
    leaks_df = docs.select(
        doc_key().alias("doc"), lit(None).cast(_LEAKS_SCHEMA).alias("leaks")
    ).filter(lit(False))
    for items in _split_benchmark(benchmark, settings.block_bytes):
        if (
            block_leaks_df := _search_block(docs, items, weights, total, settings)
        ) is not None:
            leaks_df = leaks_df.unionByName(block_leaks_df)
    return leaks_df


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add ``leaks``: each benchmark item found in ``text``, with its ``overlap``, ``answer_overlap`` and ``cosine``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the last quarter of the
    item. A verbatim excerpt of ``run_words`` words is always detected, regardless of the item's length.
    Matching ignores case and punctuation. Null and empty texts have no leaks. Items shorter than ``min_words``
    words are never reported, because they could match by chance. Items with identical text are all reported.
    All input rows and their other columns are preserved, including duplicates and rows with a null id.
    """
    merged_leaks = expr(
        "sort_array(array_distinct(flatten(collect_set(leaks)))) AS leaks"
    )
    leaks_df = (
        _find_leaks_by_document(docs, benchmark, settings)
        .groupBy("doc")
        .agg(merged_leaks)
    )
    joined_df, struct_col = left_join_as_struct(docs, doc_key(), leaks_df)
    return joined_df.withColumn(
        "leaks", coalesce(col(struct_col)["leaks"], array().cast(_LEAKS_SCHEMA))
    ).drop(struct_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, with all columns unchanged."""
    key_col = unused_column_name(docs)
    contaminated_df = _find_leaks_by_document(docs, benchmark, settings).select(
        col("doc").alias(key_col)
    )
    return (
        docs.withColumn(key_col, doc_key())
        .join(contaminated_df, key_col, "left_anti")
        .drop(key_col)
    )
