"""Read-only lookup tables indexed by a sharded minimal perfect hash.

The hash is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets", 2017). A key sets a bit at the first level where it has no collision, and its slot is the number
of set bits before that one. This maps the n keys of a shard to slots 0 to n - 1. Keys aren't stored:
each slot holds a fingerprint that is used to reject unknown keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import LongType, StructField, StructType

from stallbook.llm.arrays import sizes_to_offsets, mix64, runs
from stallbook.llm.execution import ship_package
from stallbook.llm.files import read_arrays, write_arrays

KEYS_PER_SHARD = 1 << 19
MIN_SHARDS = 8
# Size limit, in bytes, for each reader's cache of open shards.
RESIDENT_BYTES = 128 << 20
_MAX_LEVELS = 200


def _hash_positions(
    keys: np.ndarray, fingerprints: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (
        mix64(keys.astype(np.uint64) ^ mix64(fingerprints + level)) % np.uint64(size)
    ).astype(np.int64)


def build_perfect_hash(
    keys: np.ndarray, fingerprints: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the minimal perfect hash arrays for one or more distinct (key, fingerprint) pairs."""
    levels = []
    while len(keys):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("A perfect hash needs distinct keys.")
        size = 64 * math.ceil(len(keys) / 32)
        positions = _hash_positions(keys, fingerprints, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        collided = ~levels[-1][positions]
        keys = keys[collided]
        fingerprints = fingerprints[collided]
    bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
    ranks = sizes_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
    return {
        "bits": bits,
        "ranks": ranks,
        "level_bounds": sizes_to_offsets([len(level) for level in levels]),
    }


def lookup_slots(
    arrays: dict[str, np.ndarray], keys: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Return the slot for each key. An unknown key maps to either -1 or another key's slot."""
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level_offsets = arrays["level_bounds"]
    for level, size in enumerate(np.diff(level_offsets)):
        word_indices, bit_offsets = np.divmod(
            level_offsets[level]
            + _hash_positions(keys[pending], fingerprints[pending], level, size),
            64,
        )
        bits = arrays["bits"][word_indices]
        bit_masks = np.uint64(1) << bit_offsets.astype(np.uint64)
        is_set = (bits & bit_masks) != 0
        slots[pending[is_set]] = (
            arrays["ranks"][word_indices] + np.bitwise_count(bits & (bit_masks - 1))
        )[is_set]
        if not len(pending := pending[~is_set]):
            break
    return slots


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.arrow"


@dataclass(frozen=True)
class PerfectHashTable:
    """A table of integer ``columns`` keyed by ``key`` and ``fingerprint``, two 64-bit hashes of the lookup value."""

    folder: str
    columns: list[str]
    shard_bytes: list[int]

    @classmethod
    def build(
        cls, entries: DataFrame, folder: str, keys_per_shard: int = KEYS_PER_SHARD
    ) -> PerfectHashTable:
        """Build the table, writing each shard from a single task. ``entries`` is read twice."""
        columns = [
            name for name in entries.columns if name not in ("key", "fingerprint")
        ]
        num_shards = max(MIN_SHARDS, math.ceil(entries.count() / keys_per_shard))

        def write_shard(group_key, table):
            values = {
                name: table[name].to_numpy() for name in ("fingerprint", *columns)
            }
            keys = table["key"].to_numpy()
            shard = group_key[0].as_py()
            arrays = build_perfect_hash(keys, values["fingerprint"])
            slot_order = np.argsort(lookup_slots(arrays, keys, values["fingerprint"]))
            arrays |= {name: column[slot_order] for name, column in values.items()}
            return pa.table(
                {
                    "number": [shard],
                    "size": [write_arrays(_shard_path(folder, shard), arrays)],
                }
            )

        ship_package(entries.sparkSession)
        by_shard = entries.withColumn("_shard", pmod("key", lit(num_shards))).groupBy(
            "_shard"
        )
        shard_sizes = dict(
            by_shard.applyInArrow(write_shard, "number long, size long").collect()
        )
        return cls(
            folder, columns, [shard_sizes.get(shard, 0) for shard in range(num_shards)]
        )

    def __reduce__(self):
        """Exclude the cache of open shards when pickling."""
        return PerfectHashTable, (self.folder, self.columns, self.shard_bytes)

    @cached_property
    def _open(self):
        max_cached_shards = max(
            1, RESIDENT_BYTES * len(self.shard_bytes) // max(sum(self.shard_bytes), 1)
        )
        return lru_cache(max_cached_shards)(read_arrays)

    def probe(
        self, keys: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return a mask of the keys found in the table and each column's values, with 0 for missing keys."""
        found = np.zeros(len(keys), bool)
        values = {name: np.zeros(len(keys), np.int64) for name in self.columns}
        shard_ids = keys % len(self.shard_bytes)
        order = np.argsort(shard_ids)
        for indices in (order[run] for run in runs(shard_ids[order])):
            if self.shard_bytes[shard := int(shard_ids[indices[0]])]:
                arrays = self._open(_shard_path(self.folder, shard))
                slots = lookup_slots(arrays, keys[indices], fingerprints[indices])
                found[indices] = is_match = (slots >= 0) & (
                    arrays["fingerprint"][slots] == fingerprints[indices]
                )
                for name, column in values.items():
                    column[indices[is_match]] = arrays[name][slots[is_match]]
        return found, values

    def lookup(self, df: DataFrame) -> DataFrame:
        """Inner-join ``df`` to the table on ``key`` and ``fingerprint``, appending the table's columns.

        Rows are partitioned by shard, so each task opens only a few shards regardless of table size. The
        rebalance hint splits a partition skewed by a hot key across several tasks.
        """

        def probe_batches(batches):
            for batch in batches:
                found, values = self.probe(
                    batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
                )
                yield pa.record_batch(
                    [*batch.columns, *values.values()], [*batch.schema.names, *values]
                ).filter(found)

        ship_package(df.sparkSession)
        schema = StructType(
            [*df.schema, *(StructField(name, LongType()) for name in self.columns)]
        )
        partitioned_df = df.withColumn(
            "_shard", pmod("key", lit(len(self.shard_bytes)))
        ).hint("rebalance", "_shard")
        return (
            partitioned_df.sortWithinPartitions("_shard")
            .drop("_shard")
            .mapInArrow(probe_batches, schema)
        )
