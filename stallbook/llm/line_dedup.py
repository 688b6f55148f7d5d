"""Line-level deduplication: remove boilerplate lines shared by many documents.

Counting shuffles only the line hashes. The counts are stored in a table indexed by a sharded minimal perfect
hash, whose arrays are probed in place for each document's lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, inline

from stallbook.llm.arrays import (
    sizes_to_offsets,
    list_array,
    flatten_lists,
    segment_ids,
    struct_array,
)
from stallbook.llm.execution import apply_text_kernel
from stallbook.llm.files import resolve_task_folder
from stallbook.llm.frames import (
    doc_id,
    doc_key,
    with_struct_fields,
    left_join_as_struct,
)
from stallbook.llm.perfect_hash import KEYS_PER_SHARD, RESIDENT_BYTES, PerfectHashTable
from stallbook.runtime import materialize_to_parquet

_BLOCK_BYTES = 4 << 20
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document count and largest document id per line key. Keys that occur in only one document are omitted."""

    table: PerfectHashTable
    min_length: int


class _LineBlock:
    """A block of texts split into lines."""

    def __init__(self, texts: pa.StringArray) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.bounds = line_lists.offsets.to_numpy().astype(np.int64)

    def hashed(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of lines whose key meets ``min_length``, and both halves of each key's 128-bit hash."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(line_indices).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return (
            line_indices,
            *np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy(),
        )

    def without(self, drop_indices: np.ndarray) -> pa.StructArray:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        offsets = sizes_to_offsets(keep_mask)[self.bounds]
        text = pc.binary_join(list_array(offsets, self.lines.filter(keep_mask)), "\n")
        return struct_array(
            text=text,
            n_lines=np.diff(self.bounds),
            n_dropped=np.diff(self.bounds - offsets),
        )


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc``, ``line_no``, ``key`` and ``fingerprint`` for every line that meets ``min_length``."""

    def hash_lines(texts):
        lines = _LineBlock(texts)
        line_indices, keys, fingerprints = lines.hashed(min_length)
        offsets = np.searchsorted(line_indices, lines.bounds)
        line_numbers = line_indices - lines.bounds[segment_ids(offsets)]
        return list_array(
            offsets,
            struct_array(line_no=line_numbers, key=keys, fingerprint=fingerprints),
        )

    return_type = "array<struct<line_no long, key long, fingerprint long>>"
    hashes = apply_text_kernel(
        docs.sparkSession, hash_lines, return_type, block_bytes=_BLOCK_BYTES
    )
    return docs.select(doc_key().alias("doc"), hashes.alias("lines")).select(
        "doc", inline("lines")
    )


def index_lines(
    docs: DataFrame, min_length: int = 20, keys_per_shard: int = KEYS_PER_SHARD
) -> LineIndex:
    """Build an index that counts the distinct document ids per line key of at least ``min_length`` code points.

    A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """
    counts = (
        _line_hashes(docs, min_length)
        .groupBy("key", "fingerprint")
        .agg(
            count_distinct("doc.doc_id").alias("documents"),
            F.max("doc.doc_id").alias("owner"),
        )
    )
    duplicate_counts = materialize_to_parquet(counts.filter("documents > 1"))
    return LineIndex(
        PerfectHashTable.build(
            duplicate_counts, resolve_task_folder(docs.sparkSession), keys_per_shard
        ),
        min_length,
    )


def _drop_lines_map_side(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    def drop_lines(texts, doc_ids):
        lines = _LineBlock(texts)
        line_indices, keys, fingerprints = lines.hashed(index.min_length)
        _, line_stats = index.table.probe(keys, fingerprints)
        is_owner = pc.equal(
            doc_ids.take(segment_ids(lines.bounds)[line_indices]), line_stats["owner"]
        ).fill_null(False)
        return lines.without(
            line_indices[
                (line_stats["documents"] >= min_documents) & ~np.asarray(is_owner)
            ]
        )

    return with_struct_fields(
        docs,
        apply_text_kernel(
            docs.sparkSession,
            drop_lines,
            _RESULT_SCHEMA,
            doc_id(),
            block_bytes=_BLOCK_BYTES,
        ),
    )


def _drop_lines_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    def drop_lines(texts, line_numbers):
        lines, (flat_line_numbers, offsets) = _LineBlock(texts), flatten_lists(
            line_numbers
        )
        return lines.without(lines.bounds[segment_ids(offsets)] + flat_line_numbers)

    line_stats = index.table.lookup(_line_hashes(docs, index.min_length))
    lines_to_drop = line_stats.filter(
        f"documents >= {min_documents} AND NOT owner <=> doc.doc_id"
    )
    joined_df, match_col = left_join_as_struct(
        docs,
        doc_key(),
        lines_to_drop.groupBy("doc").agg(collect_set("line_no").alias("lost")),
    )
    cleaned = apply_text_kernel(
        docs.sparkSession,
        drop_lines,
        _RESULT_SCHEMA,
        col(match_col)["lost"],
        block_bytes=_BLOCK_BYTES,
    )
    return with_struct_fields(joined_df, cleaned).drop(match_col)


def drop_common_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 3,
    resident_bytes: int = RESIDENT_BYTES,
) -> DataFrame:
    """Remove lines shared by at least ``min_documents`` documents from ``text``; add ``n_lines`` and ``n_dropped``.

    Among the documents containing such a line, the one with the largest ``doc_id`` keeps all its occurrences.
    Null or empty text counts as one empty line. Rows with the same id count as one document. Rows with a null
    id are not counted and keep no common lines. All rows and their other columns are preserved, even if the
    resulting text is empty.

    An index of up to ``resident_bytes`` is probed map-side by every task, so no text is shuffled. For a larger
    index, line hashes are shuffled by shard and the matches are joined back to the documents. Both strategies
    give the same result.
    """
    if min_documents < 2:
        raise ValueError("A common line needs at least two documents.")
    strategy = (
        _drop_lines_map_side
        if sum(index.table.shard_bytes) <= resident_bytes
        else _drop_lines_with_shuffle
    )
    return strategy(docs, index, min_documents)
