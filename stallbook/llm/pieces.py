"""Vectorized SentencePiece BPE encoding and decoding on flat arrays.

The distinct words in a block of texts are stored in a single symbol array. Each pass uses a segmented minimum
to find every word's best-ranked pair (leftmost on ties), merges those pairs in all words at once, and compacts
the array, until no mergeable pairs remain. The SentencePiece library is used only to load the model file and
validate the lookup tables.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from stallbook.llm.arrays import (
    sizes_to_offsets,
    list_array,
    flatten_lists,
    segment_ids,
    concat_ranges,
    run_start_mask,
    runs,
    struct_array,
)
from stallbook.llm.execution import apply_text_kernel, ship_package
from stallbook.llm.frames import with_struct_fields
from stallbook.llm.texts import code_points, split_and_dictionary_encode, utf8_bytes

SPACE_MARK = "▁"
# Vectorized merging takes one pass per merge, so longer words use a heap, which gives the same merge order.
LONG_WORD_THRESHOLD = 256
_NO_PAIR = np.iinfo(np.int32).max
_BLOCK_BYTES = 2 << 20
# Texts that detect unsupported models: unigram models and those with normalization or no dummy prefix.
_VALIDATION_TEXTS = [
    "  Two  spaces,\ta tab\n",
    "ﬁne Ａ 12345 \U000e0041",
    "unbelievably hypercharacteristic tokenisations",
]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, a dummy prefix and no normalization.

    Other model types are rejected. A symbol is a piece id or, for an out-of-vocabulary character, the
    vocabulary size plus its code point.
    """

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self.size = len(ids)
        self.is_byte = np.array(processor.is_byte(ids))
        self.is_control = np.array(processor.is_control(ids))
        is_special = (
            self.is_byte | self.is_control | np.array(processor.is_unknown(ids))
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._index_merges(
            {pieces[id_]: id_ for id_ in ids if not is_special[id_]},
            np.array(processor.get_score(ids)),
        )

        surfaces = [
            (processor.decode([id_]) if is_special[id_] else pieces[id_]).encode()
            for id_ in ids
        ]
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        unprefixed_surfaces = [
            surface if is_special[id_] else surface.removeprefix(b" ")
            for id_, surface in enumerate(surfaces)
        ]
        self.surfaces = pa.array(surfaces + unprefixed_surfaces, pa.binary())
        if self.encode(pa.array(_VALIDATION_TEXTS)).to_pylist() != processor.encode(
            _VALIDATION_TEXTS, num_threads=1
        ):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalisation."
            )

    def _index_merges(self, vocabulary: dict[str, int], scores: np.ndarray) -> None:
        char_to_id = {
            ord(piece): id_ for piece, id_ in vocabulary.items() if len(piece) == 1
        }
        self.letters, self.letter_ids = pd.Index(list(char_to_id)), np.array(
            list(char_to_id.values()), np.int32
        )
        char_bigrams = {pair for piece in vocabulary for pair in pairwise(piece)}
        if any(right == " " != left for left, right in char_bigrams):
            raise ValueError("Pieces that span several words are not supported.")
        self.neighbours = pd.Index(
            [ord(left) << 32 | ord(right) for left, right in char_bigrams]
        )
        merges = {
            vocabulary[piece[:split]] << 32 | vocabulary[piece[split:]]: id_
            for piece, id_ in vocabulary.items()
            for split in range(1, len(piece))
            if piece[:split] in vocabulary and piece[split:] in vocabulary
        }
        piece_ranks = np.unique(-scores, return_inverse=True)[1]
        self.pairs = pd.Index(list(merges))
        self.pair_ids = np.array([*merges.values(), 0], np.int32)
        self.pair_ranks = np.append(piece_ranks[self.pair_ids[:-1]], _NO_PAIR).astype(
            np.int32
        )

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return indices into the pair tables. Unmergeable pairs get -1, which selects the trailing sentinel."""
        return self.pairs.get_indexer(_pair_keys(left, right))

    def _merge_words(
        self, result: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the given words of ``result``.

        Each piece id is stored at the piece's start position, and its remaining positions are set to -1.
        """
        positions = concat_ranges(starts, sizes)
        symbols = result[positions]
        ranks = self.pair_ranks[self._pairs(symbols, np.roll(symbols, -1))]
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_PAIR
            best_pairs = np.minimum.reduceat(
                _pair_keys(ranks, np.arange(len(ranks))), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_PAIR
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = result[positions[merge_idx]] = self.pair_ids[
                self._pairs(symbols[merge_idx], symbols[merge_idx + 1])
            ]
            result[positions[merge_idx + 1]] = -1
            ranks[merge_idx - 1] = self.pair_ranks[
                self._pairs(symbols[merge_idx - 1], symbols[merge_idx])
            ]
            ranks[merge_idx] = self.pair_ranks[
                self._pairs(
                    symbols[merge_idx], symbols.take(merge_idx + 2, mode="clip")
                )
            ]
            active = np.repeat(can_merge, sizes)
            active[merge_idx + 1] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            sizes = sizes[can_merge] - 1

    def _merge_long_words(
        self, result: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Like ``_merge_words``, but uses a heap to merge a word of n symbols in O(n log n) time."""
        merges = dict(
            zip(
                self.pairs.tolist(),
                zip(self.pair_ranks.tolist(), self.pair_ids.tolist()),
            )
        )

        def push_candidate(left: int, right: int) -> None:
            if merge := merges.get(word[left] << 32 | word[right]):
                heapq.heappush(
                    heap, (merge[0], left, right, word[left], word[right], merge[1])
                )

        for start, size in zip(starts.tolist(), sizes.tolist()):
            word, heap = [*result[start : start + size].tolist(), -1], []
            prev_pos = list(range(-1, size))
            next_pos = list(range(1, size + 1))
            for position in range(size):
                push_candidate(position, position + 1)
            while heap:
                _, left, right, *expected_symbols, piece_id = heapq.heappop(heap)
                if [word[left], word[right]] == expected_symbols:
                    (
                        word[left],
                        word[right],
                        next_pos[left],
                        prev_pos[next_pos[right]],
                    ) = (piece_id, -1, next_pos[right], left)
                    push_candidate(prev_pos[left], left)
                    push_candidate(left, next_pos[left])
            result[start : start + size] = word[:size]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as a list of piece ids.

        Words are also split between characters that are never adjacent in a piece, which keeps segments short
        for scripts written without spaces.
        """
        chars, offsets = code_points(words)
        char_indices = self.letters.get_indexer(chars.astype(np.int64))
        symbols = np.where(
            char_indices >= 0, self.letter_ids[char_indices], self.size + chars
        ).astype(np.int32)
        boundaries = np.ones(len(chars) + 1, bool)
        boundaries[1:-1] = (
            self.neighbours.get_indexer(_pair_keys(chars[:-1], chars[1:])) < 0
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        is_short = (sizes > 1) & (sizes <= LONG_WORD_THRESHOLD)
        is_long = sizes > LONG_WORD_THRESHOLD
        self._merge_words(symbols, starts[is_short], sizes[is_short])
        if is_long.any():
            self._merge_long_words(symbols, starts[is_long], sizes[is_long])

        is_unknown = symbols >= self.size
        id_counts = (symbols >= 0).astype(np.int64)
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars[is_unknown], "right"
        )
        ids = np.repeat(symbols, id_counts)
        ids[ids >= self.size] = self.byte_ids[
            np.frombuffer(str(chars[is_unknown].data, "utf-32-le").encode(), np.uint8)
        ]
        return list_array(sizes_to_offsets(id_counts)[offsets], ids)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        content, offsets = utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = content == ord(" ")
        words, offsets = split_and_dictionary_encode(
            content, offsets, is_space & run_start_mask(is_space)
        )
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return list_array(encoded.offsets.to_numpy()[offsets], encoded.values)

    def _decode_broken(self, surface_ids: list[int]) -> str:
        """Decode a row whose byte pieces may be invalid UTF-8, replacing each invalid byte with U+FFFD."""
        groups = groupby(
            surface_ids, lambda surface_id: self.is_byte[surface_id % self.size]
        )
        parts = (
            b"".join(self.surfaces.take(list(group)).to_pylist()) for _, group in groups
        )
        return re.sub(
            r"[\udc80-\udcff]",
            "�",
            "".join(part.decode(errors="surrogateescape") for part in parts),
        )

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        """Decode piece ids to text, omitting the dummy prefix from each row's first non-control piece."""
        ids, offsets = flatten_lists(encoded)
        non_control_idx = np.flatnonzero(~self.is_control[ids])
        surface_ids = ids.astype(np.int32)
        surface_ids[
            non_control_idx[run_start_mask(segment_ids(offsets)[non_control_idx])]
        ] += self.size
        if not (self.is_control[ids[:-1]] & self.is_byte[ids[1:]]).any():
            with suppress(pa.ArrowInvalid):
                return pc.binary_join(
                    list_array(offsets, self.surfaces.take(surface_ids)), b""
                ).cast(pa.string())
        return pa.array(
            [
                self._decode_broken(surface_ids[start:stop].tolist())
                for start, stop in pairwise(offsets)
            ]
        )


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column without BOS or EOS ids. If ``decode`` is set, also add ``decoded``.

    Null or empty text produces no ids. Rows are processed independently, so null document ids and duplicate
    rows need no special handling, other columns pass through and nothing is shuffled. Only the driver reads
    ``model_file``.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encode(texts):
        ids = model.value.encode(texts)
        return (
            struct_array(ids=ids, decoded=model.value.decode(ids))
            if decode
            else struct_array(ids=ids)
        )

    return_type = (
        "struct<ids array<int>, decoded string>" if decode else "struct<ids array<int>>"
    )
    return with_struct_fields(
        docs,
        apply_text_kernel(
            docs.sparkSession, encode, return_type, block_bytes=_BLOCK_BYTES
        ),
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null list gives empty text; null and out-of-range ids are skipped."""
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in runs(flatten_lists(batch)[1][1:] // _BLOCK_BYTES):
                yield model.value.decode(batch[block])

    ship_package(df.sparkSession)
    valid_ids = F.filter("ids", lambda id_: id_.between(0, model.value.size - 1))
    return df.withColumn("decoded", arrow_udf(decode, "string")(valid_ids))
