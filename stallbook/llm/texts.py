"""Convert batches of texts to flat arrays of bytes, code points and word hashes."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stallbook.llm.arrays import sizes_to_offsets, mix64, runs

_SPACE, _LETTER, _IDEOGRAPH, _SYMBOL = range(4)
# Kana and Han characters, which are written without spaces between words.
_IDEOGRAPH_RANGE = slice(0x3040, 0xA000)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return slices of consecutive whole texts, about ``block_bytes`` per slice, to limit a task's memory use."""
    return runs(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // block_bytes
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the per-text offsets."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and the per-text offsets."""
    joined = str(utf8_bytes(texts)[0].data, "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def span_digests(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 digest of each byte span."""
    spans = map(data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(seed)), np.uint64, len(starts)
    )


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte set in ``split_mask``. Return dictionary-encoded parts and per-text offsets."""
    boundaries = np.append(split_mask, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return string_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.where(
        np.strings.isalnum(characters), np.uint8(_LETTER), np.uint8(_SYMBOL)
    )
    classes[np.strings.isspace(characters)] = _SPACE
    classes[_IDEOGRAPH_RANGE][classes[_IDEOGRAPH_RANGE] == _LETTER] = _IDEOGRAPH
    return classes


def _span_hashes(
    chars: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span from a single prefix sum."""
    powers = np.cumprod(np.full(len(chars) + 1, _HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * powers[:-1], out=prefix_sums[1:])
    shifted = (prefix_sums[stops] - prefix_sums[starts]) * powers[len(chars) - starts]
    return mix64(shifted * np.uint64(pow(_HASH_MULTIPLIER, -len(chars), 1 << 64)))


def _words(
    texts: pa.StringArray, verbatim: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, each word's start and stop index in them, and the per-text word offsets."""
    chars, offsets = code_points(texts if verbatim else pc.utf8_lower(texts))
    classes = _character_classes().take(chars)
    boundaries = np.ones(len(chars) + 1, bool)
    boundaries[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    classes = classes[boundaries[:-1]]
    word_indices = np.flatnonzero(
        (classes != _SPACE) & (verbatim | (classes != _SYMBOL))
    )
    starts = boundaries[word_indices]
    return chars, starts, boundaries[word_indices + 1], np.searchsorted(starts, offsets)


def hashed_words(
    texts: pa.StringArray, verbatim: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the per-text offsets.

    A word is a lowercased run of letters and digits, or a single ideograph. With ``verbatim``, case is
    preserved and runs of punctuation also count as words.
    """
    chars, starts, stops, offsets = _words(texts, verbatim)
    return _span_hashes(chars, starts, stops), offsets


def hashed_words_and_stems(
    texts: pa.StringArray, stem_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash words like ``hashed_words``, preceding each longer word with its ``stem_length``-character prefix."""
    chars, starts, stops, offsets = _words(texts, verbatim=False)
    terms_per_word = 1 + (stops - starts > stem_length)
    term_offsets = sizes_to_offsets(terms_per_word)
    term_stops = np.repeat(stops, terms_per_word)
    term_stops[term_offsets[:-1]] = np.minimum(stops, starts + stem_length)
    return (
        _span_hashes(chars, np.repeat(starts, terms_per_word), term_stops),
        term_offsets[offsets],
    )
