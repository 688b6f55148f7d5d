"""Store token ids as raw binary shards with constant-time lookup by document id.

A dataset folder contains:

- ``tokens-NNNNNN.bin``: raw little-endian token ids. In filename order, the shards contain all documents
  sorted by ascending id, with null ids last.
- ``index/``: a minimal perfect hash table mapping (id, occurrence) to fingerprint, shard, offset and length.
  The occurrence is the zero-based row number within an id. Null ids are numbered as one group.
- ``keys/``: the ids and occurrences as Parquet, since a perfect hash table can't enumerate its keys.
- ``manifest.json``: written last as the commit marker for the dataset.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    spark_partition_id,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stallbook.folders import Folder
from stallbook.llm.arrays import sizes_to_offsets, list_array, runs
from stallbook.llm.execution import ship_package, sanitize_text
from stallbook.llm.files import new_file, open_file, resolve_task_folder
from stallbook.llm.frames import doc_id
from stallbook.llm.perfect_hash import PerfectHashTable
from stallbook.llm.texts import (
    split_and_dictionary_encode,
    string_array,
    text_blocks,
    utf8_bytes,
)
from stallbook.operators.ordering import with_row_number
from stallbook.runtime import materialize_to_parquet

_BLOCK_BYTES = 1 << 20
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_ROW = 64
_READ_BATCH_TOKENS = 1 << 20
_SORT_PREFIX_LENGTH = 16
# The seed used by Spark's xxhash64.
_SPARK_SEED = 42
# True for bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether a tokenizer preserves text byte for byte and splits at every ``_word_starts`` position."""
    expected_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    model = spec["model"]
    return (
        all(
            (spec["pre_tokenizer"] or {}).get(name) == value
            for name, value in expected_config.items()
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not spec["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed, within the same text, by a byte that cannot start whitespace."""
    is_non_space = np.append(_IS_NON_SPACE_LEAD_BYTE.take(data), False)
    is_non_space[offsets] = False
    return (data == ord(" ")) & is_non_space[1:]


class TextEncoder:
    """Encode texts with the tokenizers library, caching token ids per word when that gives identical results."""

    def __init__(self, spec: str) -> None:
        self.by_word = _is_plain_byte_level(json.loads(spec))
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sizes = {id_: len(token) for token, id_ in self.tokenizer.get_vocab().items()}
        sizes |= {
            id_: len(token.content.encode())
            for id_, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self.known: dict[str, bytes] = {}

    def _encode_each(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            enc.ids
            for enc in self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), sizes_to_offsets(
            list(map(len, encoded))
        )

    def _encode_words(self, words: pa.StringArray) -> np.ndarray:
        """Return the packed token ids of each word.

        To amortize per-call overhead, words are concatenated into rows and the result is split by byte length.
        """
        data, offsets = utf8_bytes(words)
        is_row_start = ~_word_starts(data, offsets)[offsets[:-1]] | (
            np.arange(len(words)) % _WORDS_PER_ROW == 0
        )
        ids, _ = self._encode_each(
            string_array(data, offsets[np.append(is_row_start, True)])
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), offsets
        )
        return (
            string_array(ids, 4 * token_offsets)
            .view(pa.binary())
            .to_numpy(zero_copy_only=False)
        )

    def _recall_or_encode(self, words: pa.StringArray) -> pa.BinaryArray:
        cache_keys = words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self.known.get, cache_keys), object, len(words))
        misses = np.flatnonzero(~packed.astype(bool))
        packed[misses] = self._encode_words(words.take(misses))
        self.known.update(
            islice(
                zip(cache_keys[misses], packed[misses]),
                _WORD_CACHE_SIZE - len(self.known),
            )
        )
        return pa.array(packed, pa.binary())

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets."""
        if not self.by_word:
            return self._encode_each(texts)
        data, offsets = utf8_bytes(texts)
        words, offsets = split_and_dictionary_encode(
            data, offsets, _word_starts(data, offsets)
        )
        ids, byte_offsets = utf8_bytes(self._recall_or_encode(words.dictionary))
        encoded = list_array(byte_offsets // 4, ids.view("<u4")).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets].astype(
            np.int64
        )


@lru_cache(1)
def _get_worker_encoder(spec: str) -> TextEncoder:
    """Return this Python worker's cached encoder, single-threaded by default as Spark runs a worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(spec)


def _token_file_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:06d}.bin"


def sort_into_shards(texts: DataFrame, shards: int | None = None) -> DataFrame:
    """Range-partition and sort rows by id, then by text prefix and text hash.

    This lets rows with the same id, and even duplicate rows, span shards without storing full texts in the
    range boundaries.
    """
    sort_keys = [
        asc_nulls_last("doc_id"),
        substring("text", 1, _SORT_PREFIX_LENGTH),
        xxhash64("text"),
    ]
    with_source = texts.withColumn("source", spark_partition_id())
    partitioned = with_source.repartitionByRange(
        *([shards] if shards else []), *sort_keys, "source"
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("source")


def _iter_document_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Int64Array, pa.StringArray]]:
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        for block in text_blocks(texts, _BLOCK_BYTES):
            yield batch["doc_id"][block], texts[block]


def _write_shard(
    batches, folder: str, spec: Broadcast, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition, stream it to its shard file, and yield each document's location."""
    blocks = _iter_document_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    encoder = _get_worker_encoder(spec.value)
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with new_file(_token_file_path(folder, shard)) as stream:
        for doc_ids, texts in chain([first_block], blocks):
            ids, offsets = encoder.encode(texts)
            stream.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written, shards = offsets[-1], np.full(len(doc_ids), shard, np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": shards,
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add ``key`` and ``fingerprint``. The pair is collision-free because XXH64 is bijective on 64-bit integers."""
    salt = "if(doc_id IS NULL, ~occurrence, occurrence)"
    keyed = df.withColumn("key", expr(f"xxhash64(coalesce(doc_id, 0L)) ^ {salt}"))
    return keyed.withColumn("fingerprint", expr(f"xxhash64(key) ^ {salt}"))


def _spark_xxhash64(value: np.ndarray) -> np.ndarray:
    return np.array(
        [xxhash.xxh64_intdigest(value.astype("<i8").tobytes(), _SPARK_SEED)], np.uint64
    ).view(np.int64)


@dataclass(frozen=True)
class TokenDataset:
    """Reader for a token dataset. Use ``dataset[doc_id]`` for point lookups without Spark, or ``read`` in bulk.

    ``dataset[doc_id, occurrence]`` selects among rows with the same id. Pass ``None`` for rows with a null id.
    """

    folder: str
    dtype: str
    shard_starts: list[int]
    index: PerfectHashTable

    @classmethod
    def open(cls, folder: str) -> TokenDataset:
        with open_file(f"{folder}/manifest.json") as stream:
            manifest = json.loads(stream.read())
        index = PerfectHashTable(
            f"{folder}/index", ["shard", "offset", "n_tokens"], manifest["index_bytes"]
        )
        return cls(
            folder,
            manifest["dtype"],
            sizes_to_offsets(manifest["shard_tokens"]).tolist(),
            index,
        )

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        with open_file(_token_file_path(self.folder, shard)) as stream:
            return np.frombuffer(
                stream.read_at(count * itemsize, offset * itemsize), self.dtype, count
            )

    def __getitem__(self, doc_key: int | None | tuple[int | None, int]) -> np.ndarray:
        id_, occurrence = doc_key if isinstance(doc_key, tuple) else (doc_key, 0)
        salt = ~occurrence if id_ is None else occurrence
        key = _spark_xxhash64(np.array(id_ or 0)) ^ salt
        found, location = self.index.probe(key, _spark_xxhash64(key) ^ salt)
        if occurrence < 0 or not found[0]:
            raise KeyError(doc_key)
        return self._ids(*(int(column[0]) for column in location.values()))

    def _read_payloads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield token payloads, coalescing contiguous documents into a single read."""
        for batch in batches:
            shards, offsets, sizes = (
                batch[name].to_numpy() for name in self.index.columns
            )
            for run in runs(
                shards,
                offsets // _READ_BATCH_TOKENS,
                offsets - sizes_to_offsets(sizes)[:-1],
            ):
                shard = int(shards[run.start])
                run_offsets = sizes_to_offsets(sizes[run])
                ids = self._ids(shard, int(offsets[run.start]), int(run_offsets[-1]))
                payloads = string_array(ids.astype("<u4"), 4 * run_offsets).view(
                    pa.binary()
                )
                columns = [
                    batch["doc_id"][run],
                    self.shard_starts[shard] + offsets[run],
                    sizes[run],
                    payloads,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "payload"]
                )

    def _addresses(self, spark: SparkSession, keys: DataFrame | None) -> DataFrame:
        stored = spark.read.schema("doc_id long, occurrence long").parquet(
            f"{self.folder}/keys"
        )
        if keys is None:
            return stored.fillna(0, ["occurrence"])
        if "occurrence" in keys.columns:
            requested = keys.select(doc_id(), col("occurrence").cast("long"))
            return requested.toDF(*stored.columns).filter("occurrence >= 0")
        ids = keys.select(doc_id().alias("doc_id")).dropna()
        return ids.selectExpr("doc_id", "0L AS occurrence").union(
            ids.join(stored.filter("occurrence > 0"), "doc_id")
        )

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows for each ``doc_id`` in ``keys``, or the whole dataset. Null and unknown ids are skipped.

        If ``keys`` has an ``occurrence`` column, each key identifies a single row, which may have a null id.

        ``start`` is the document's global token offset, and ``payload`` contains its ``n_tokens`` token ids as
        little-endian unsigned 32-bit integers.
        """
        locations = self.index.lookup(
            _with_hashes(self._addresses(spark, keys)).drop("occurrence")
        )
        num_partitions = max(
            2 * spark.sparkContext.defaultParallelism,
            self.shard_starts[-1] // (32 * _READ_BATCH_TOKENS),
        )
        partitioned = locations.drop("key", "fingerprint").repartition(
            num_partitions, "shard", expr(f"offset div {_READ_BATCH_TOKENS}")
        )
        schema = "doc_id long, start long, n_tokens long, payload binary"
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            self._read_payloads, schema
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> TokenDataset:
    """Tokenize each text without special tokens, append ``end_id``, and write a dataset to a new or empty folder.

    Token ids use two bytes if the vocabulary fits, otherwise four. ``shards`` defaults to the session's shuffle
    partition count. A null or empty text is stored as just ``end_id``. Every row is stored, including those with
    null or duplicate ids; rows with the same id are contiguous and their order depends only on their texts. Other
    columns are ignored, and empty input produces an empty dataset. ``tokenizer_file`` is read only on the driver.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty.")
    folder = resolve_task_folder(spark, folder)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    spec = spark.sparkContext.broadcast(tokenizer.to_str())
    ship_package(spark)

    texts = docs.select(doc_id().alias("doc_id"), sanitize_text().alias("text"))
    sorted_texts = sort_into_shards(texts, shards)
    write_shard = partial(
        _write_shard, folder=folder, spec=spec, end_id=end_id, dtype=dtype
    )
    locations = materialize_to_parquet(
        sorted_texts.mapInArrow(
            write_shard, "doc_id long, shard int, offset long, n_tokens long"
        )
    )

    numbered = with_row_number(locations, ["doc_id"], ["shard", "offset"], "occurrence")
    entries = materialize_to_parquet(
        numbered.withColumn("occurrence", col("occurrence") - 1)
    )
    entries.select("doc_id", "occurrence").write.parquet(f"{folder}/keys")
    index = PerfectHashTable.build(
        _with_hashes(entries).drop("doc_id", "occurrence"), f"{folder}/index"
    )
    shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
    shard_tokens = [
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)
    ]
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "shard_tokens": shard_tokens,
        "index_bytes": index.shard_bytes,
    }
    with new_file(f"{folder}/manifest.json") as stream:
        stream.write(json.dumps(manifest).encode())
    return TokenDataset.open(folder)
