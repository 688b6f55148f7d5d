"""Exact substring deduplication across documents using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries fall at its local minima (Bjørner et
al., "Content-dependent chunking for differential compression, the local maximum approach", 2010). A boundary
depends only on the few bytes around it, so a passage yields the same chunks wherever it appears, and an
insertion affects only the chunks that it touches. Chunks are compared by their digests.

A chunk that is unique to one document prunes every word window that contains it. The remaining candidate
windows are compared directly, which gives the exact boundaries of each passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, expr, struct

from stallbook.llm.arrays import (
    sizes_to_offsets,
    list_array,
    flatten_lists,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from stallbook.llm.execution import apply_text_kernel
from stallbook.llm.frames import (
    doc_id,
    doc_key,
    with_struct_fields,
    left_join_as_struct,
)
from stallbook.llm.texts import (
    is_ascii_whitespace,
    span_digests,
    string_array,
    utf8_bytes,
)
from stallbook.runtime import (
    RollingCheckpoint,
    session_settings,
    materialize_to_parquet,
)

GEAR = mix64(np.arange(1, 257)).astype(np.uint16)
# Rolling hash window size: a byte is shifted out of the hash after this many further bytes.
GEAR_WINDOW = 16
_FORCED_CUT_HORIZONS = 4
# In a non-whitespace run longer than _LONGEST_WORD bytes, every _UNSPACED_WORD bytes count as one word.
_LONGEST_WORD, _UNSPACED_WORD = 64, 3
_SPANS_SCHEMA = "array<struct<start long, stop long>>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = 2 * hash + GEAR[byte]`` at every byte by repeatedly doubling the window."""
    hashes = GEAR.take(content)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _local_minima(values: np.ndarray, horizon: int) -> np.ndarray:
    """Return the indices whose value is strictly less than all others within ``horizon`` on both sides."""
    window_min, width = np.pad(values, horizon), 1
    while width < horizon:
        step = min(width, horizon - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    return np.flatnonzero(
        (values < window_min[: len(values)]) & (values < window_min[horizon + 1 :])
    )


def _forced_cuts(boundaries: np.ndarray, size: int) -> np.ndarray:
    """Return cut points every ``size`` bytes in gaps of at least ``2 * size``, since periodic text has no local minima."""
    counts = np.maximum(np.diff(boundaries) // size - 1, 0)
    return np.repeat(boundaries[:-1], counts) + size * concat_ranges(
        np.ones_like(counts), counts
    )


def _digest_membership_mask(
    digests: np.ndarray, text_ids: np.ndarray, digest_lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the digests that appear in their own text's entry in ``digest_lists``."""
    flat_digests, offsets = flatten_lists(digest_lists)
    return pc.is_in(
        digests + text_ids, pa.array(flat_digests + segment_ids(offsets))
    ).to_numpy(zero_copy_only=False)


class ContentDefinedChunks:
    """Content-defined chunks for a batch of texts, each about ``2 * horizon`` bytes long.

    A cut point advances to the end of its word if that is within the horizon, otherwise to a UTF-8 character boundary.
    """

    def __init__(self, texts: pa.StringArray, horizon: int) -> None:
        content, offsets = utf8_bytes(texts)
        cuts = _local_minima(gear_hashes(content), horizon)
        text_ids = np.searchsorted(offsets, cuts, "right") - 1
        cuts = cuts[
            (cuts - offsets[text_ids] >= horizon + GEAR_WINDOW)
            & (offsets[text_ids + 1] - cuts > horizon)
        ]
        self.horizon, self.minima = horizon, cuts
        cuts = np.concatenate(
            [
                cuts,
                _forced_cuts(
                    np.sort(np.concatenate([cuts, offsets])),
                    _FORCED_CUT_HORIZONS * horizon,
                ),
            ]
        )
        lookahead = content[cuts[:, None] + np.arange(horizon)]
        is_space = is_ascii_whitespace(lookahead)
        cuts += np.where(
            is_space.any(axis=1),
            is_space.argmax(axis=1) + 1,
            (lookahead[:, :4] >> 6 != 2).argmax(axis=1),
        )
        boundaries = np.sort(np.concatenate([cuts, offsets]))
        self.natural_edges = cuts[: len(self.minima)]
        self.edges = boundaries[run_start_mask(boundaries)]
        self.bounds = np.searchsorted(self.edges, offsets)
        self.texts = segment_ids(self.bounds)
        self.digests = span_digests(content, self.edges[:-1], self.edges[1:]).view(
            np.int64
        )

    def may_repeat(
        self, starts: np.ndarray, stops: np.ndarray, shared: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte spans that may be duplicated elsewhere, given the mask of ``shared`` chunks.

        A chunk between two local minima recurs wherever the bytes that determine both boundaries recur. If such a
        chunk is not shared, any span covering those bytes is unique. Other chunks depend on distant text and
        cannot be used for pruning.
        """
        chunk_ids = np.searchsorted(self.edges, self.natural_edges)
        unique = np.flatnonzero((np.diff(chunk_ids) == 1) & ~shared[chunk_ids[:-1]])
        context_starts = self.minima[unique] - self.horizon - GEAR_WINDOW
        context_ends = self.minima[unique + 1] + self.horizon
        return (
            np.append(context_ends, self.edges[-1])[
                np.searchsorted(context_starts, starts)
            ]
            >= stops
        )


def _words(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, stop offset and weight of each word.

    A word weighs ``_UNSPACED_WORD``. Overlong words are split into characters, each weighted by its byte length.
    """
    is_space = is_ascii_whitespace(content)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    ideographs = np.flatnonzero((content >= 0xE3) & (content <= 0xE9))
    is_boundary[offsets] = is_boundary[ideographs] = is_boundary[ideographs + 3] = True
    boundaries = np.flatnonzero(is_boundary)
    is_overlong = np.repeat(np.diff(boundaries) > _LONGEST_WORD, np.diff(boundaries))
    is_boundary[:-1] |= is_overlong & (content >> 6 != 2)
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(~is_space[boundaries[:-1]])
    starts = boundaries[word_indices]
    stops = boundaries[word_indices + 1]
    return starts, stops, np.where(is_overlong[starts], stops - starts, _UNSPACED_WORD)


class WordWindows:
    """Sliding windows of ``size`` words over a batch of texts, each stored as a text index and a byte span."""

    def __init__(self, texts: pa.StringArray, size: int) -> None:
        self.content, self.bounds = utf8_bytes(texts)
        starts, stops, weights = _words(self.content, self.bounds)
        word_offsets = np.searchsorted(starts, self.bounds)
        cum_weights = sizes_to_offsets(weights)
        text_ids = segment_ids(word_offsets)
        ends = np.searchsorted(cum_weights, cum_weights[:-1] + size * _UNSPACED_WORD)
        is_complete = ends <= word_offsets[text_ids + 1]
        self.texts = text_ids[is_complete]
        self.starts = starts[is_complete]
        self.stops = stops[ends[is_complete] - 1]

    def keep(self, mask: np.ndarray) -> None:
        self.texts, self.starts, self.stops = (
            self.texts[mask],
            self.starts[mask],
            self.stops[mask],
        )

    def digests(self) -> np.ndarray:
        return span_digests(self.content, self.starts, self.stops).view(np.int64)

    def by_text(
        self, text_ids: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        return list_array(
            np.searchsorted(text_ids, np.arange(len(self.bounds))), values
        )

    def _merged(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_ids = self.texts[mask]
        starts = self.starts[mask]
        stops = self.stops[mask]
        is_span_start = run_start_mask(text_ids)
        is_span_start[1:] |= starts[1:] > stops[:-1]
        return (
            text_ids[is_span_start],
            starts[is_span_start],
            stops[np.roll(is_span_start, -1)],
        )

    def passages(self, mask: np.ndarray) -> pa.ListArray:
        """Merge the windows selected by ``mask`` and return their character spans for each text."""
        (text_ids, starts, stops), continuation_offsets = self._merged(
            mask
        ), np.flatnonzero(self.content >> 6 == 2)
        text_start, start, stop = (
            pos - np.searchsorted(continuation_offsets, pos)
            for pos in (self.bounds[text_ids], starts, stops)
        )
        return self.by_text(
            text_ids, struct_array(start=start - text_start, stop=stop - text_start)
        )

    def without(self, mask: np.ndarray) -> pa.StringArray:
        _, starts, stops = self._merged(mask)
        bytes_removed = sizes_to_offsets(stops - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return string_array(
            np.delete(self.content, concat_ranges(starts, stops - starts)),
            self.bounds - bytes_removed,
        )


def _find_shared_digests(digests_df: DataFrame) -> DataFrame:
    """Split each ``doc``'s shared ``digests`` into ``owned`` (it has the lowest id for the digest) and ``borrowed``.

    Each digest's ids are reduced to their min and max before the shuffle. The result is materialized so that
    adaptive query execution can split the skewed join when much of the corpus shares a digest. Digests are
    grouped by id and text hash, so each list is bounded by the size of one text, however many texts share an id.
    """
    exploded_df = digests_df.select("doc.*", explode("digests").alias("digest"))
    id_ranges_df = exploded_df.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    shared_df = exploded_df.join(
        materialize_to_parquet(id_ranges_df.filter("owner < last").drop("last")),
        "digest",
    )
    return shared_df.groupBy(struct("doc_id", "text_hash").alias("doc")).agg(
        expr("collect_set(digest) FILTER (WHERE doc_id = owner) AS owned"),
        expr("collect_set(digest) FILTER (WHERE doc_id > owner) AS borrowed"),
    )


def find_shared_chunks(docs: DataFrame, horizon: int) -> DataFrame:
    """Return each ``doc``'s chunk digests that also occur under other ids, split into ``owned`` and ``borrowed``."""

    def hash_chunks(texts):
        chunks = ContentDefinedChunks(texts, horizon)
        return list_array(chunks.bounds, chunks.digests)

    digests = apply_text_kernel(docs.sparkSession, hash_chunks, "array<long>")
    digests_df = docs.filter(doc_id().isNotNull()).select(
        doc_key().alias("doc"), digests.alias("digests")
    )
    return _find_shared_digests(materialize_to_parquet(digests_df))


def _find_candidate_windows(docs: DataFrame, min_words: int, horizon: int) -> DataFrame:
    """Return, per ``doc``, the ``digests`` of the windows that remain after chunk-based pruning."""

    def hash_windows(texts, shared):
        chunks = ContentDefinedChunks(texts, horizon)
        windows = WordWindows(texts, min_words)
        windows.keep(
            chunks.may_repeat(
                windows.starts,
                windows.stops,
                _digest_membership_mask(chunks.digests, chunks.texts, shared),
            )
        )
        return windows.by_text(windows.texts, windows.digests())

    shared_df = find_shared_chunks(docs, horizon).selectExpr(
        "doc", "concat(owned, borrowed) AS shared"
    )
    joined_df, match_col = left_join_as_struct(
        docs.filter(doc_id().isNotNull()), doc_key(), shared_df
    )
    digests = apply_text_kernel(
        docs.sparkSession, hash_windows, "array<long>", col(match_col)["shared"]
    )
    return joined_df.select(
        doc_key().alias("doc"), array_distinct(digests).alias("digests")
    ).filter("size(digests) > 0")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, horizon: int = 18
) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that occurs byte for byte under a lower id.

    Adds ``removed``, the deleted spans, and ``repeated``, all such passages shared with other documents,
    including the first occurrence. Spans are zero-based character offsets into the original text, with ``stop``
    exclusive, and run from a passage's first word to its last. Words are split on ASCII whitespace. Each ideograph
    counts as a word, as do every three bytes of any other run over 64 bytes. ``horizon`` affects only performance.

    Repeats within a single document are kept. Rows with the same id count as one document, and rows with a null
    id are not deduplicated. Null text becomes an empty string. All rows and their other columns are preserved.
    """
    if horizon < 4:
        raise ValueError(
            "The horizon must span a whole character, which is up to 4 bytes."
        )
    if min_words < 1:
        raise ValueError("A passage has at least one word.")

    def remove_passages(texts, owned, borrowed):
        windows = WordWindows(texts, min_words)
        windows.keep(owned.is_valid().to_numpy(zero_copy_only=False)[windows.texts])
        digests = windows.digests()
        is_canonical, is_duplicate = (
            _digest_membership_mask(digests, windows.texts, digest_lists)
            for digest_lists in (owned, borrowed)
        )
        repeated = windows.passages(is_canonical | is_duplicate)
        removed = windows.passages(is_duplicate)
        return struct_array(
            text=windows.without(is_duplicate), repeated=repeated, removed=removed
        )

    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidates = RollingCheckpoint(docs)
        candidates.advance(lambda df: _find_candidate_windows(df, min_words, horizon))
        shared_df = materialize_to_parquet(_find_shared_digests(candidates.rows))
    joined_df, match_col = left_join_as_struct(docs, doc_key(), shared_df.hint("merge"))
    result_schema = f"text string, repeated {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}"
    result = apply_text_kernel(
        docs.sparkSession,
        remove_passages,
        result_schema,
        col(match_col)["owned"],
        col(match_col)["borrowed"],
    )
    return with_struct_fields(joined_df, result).drop(match_col)
