"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, which also spreads out groups of duplicates. One task builds
each shard's graph and writes it to shared storage. Every shard then queries every shard, widening the beam
until a recall audit against brute-force search passes. Candidates are verified in double precision.

Within a shard, near-duplicates form a ball: a group of vectors within some radius of one graph node. The
triangle inequality resolves most pairs of balls in bulk, so links between duplicates are counted without
enumerating every pair. Tasks emit link counts and spanning edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, size

from stallbook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    runs,
    steps,
    union_sets,
)
from stallbook.llm.execution import ship_package
from stallbook.llm.files import read_arrays, resolve_task_folder, write_arrays
from stallbook.llm.hnsw import HnswGraph, build_graph
from stallbook.operators.graph import connected_components
from stallbook.runtime import materialize_to_parquet

Pairs = tuple[np.ndarray, np.ndarray]

# Rounding tolerance for angular bounds, in radians. Pairs that the bounds can't resolve are verified individually.
_TOLERANCE = 1e-6
_MAX_MATRIX_CELLS = 1 << 19
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the graph ``degree``, initial ``beam`` width, recall audit and shard size.

    More shards build faster, but each adds one search per vector. Beyond ``first_shard_rows``, shard count and
    shard size therefore grow at the same rate, until each shard holds ``max_shard_values`` values.
    """

    degree: int = 16
    beam: int = 16
    min_recall: float = 0.98
    audit_queries: int = 200
    first_shard_rows: int = 8192
    max_shard_values: int = 1 << 22


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _write_shard(
    key: tuple, table: pa.Table, folder: str, threshold: float, degree: int
) -> pa.Table:
    dimensions, shard = (part.as_py() for part in key)
    ids = table["vec_id"].to_numpy()
    order = np.lexsort((table["digest"].to_numpy(), mix64(ids)))
    order = order[run_start_mask(ids[order])]
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)[order]
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    graph, leaders = build_graph(
        unit_vectors, degree, math.cos(0.49 * math.acos(threshold))
    )
    radii = np.zeros(len(order))
    np.maximum.at(
        radii,
        leaders,
        _cosines_to_angles(np.einsum("nd,nd->n", unit_vectors, unit_vectors[leaders])),
    )
    arrays = {
        "ids": ids[order],
        "vectors": vectors,
        "norms": norms,
        "leaders": leaders,
        "radii": radii,
    }
    layers = {f"layer{level}": links for level, links in enumerate(graph.layers)}
    write_arrays(
        f"{folder}/{dimensions}-{shard}.arrow",
        {**arrays, "units": graph.vectors, **layers},
    )
    return pa.table({"dimensions": [dimensions], "shard": [shard]})


class _Shard:
    """A shard's graph and balls. All members of a ball are linked, as its diameter is below the threshold angle."""

    def __init__(self, path: str) -> None:
        arrays = read_arrays(path)
        self.ids = arrays["ids"]
        self.vectors = arrays["vectors"]
        self.norms = arrays["norms"]
        self.leaders = arrays["leaders"]
        self.radii = arrays["radii"]
        self.graph = HnswGraph(
            arrays["units"],
            [links for name, links in arrays.items() if name.startswith("layer")],
        )
        self.sizes = np.bincount(self.leaders, minlength=len(self.ids))
        self.nodes = np.flatnonzero(self.sizes)
        self._by_ball, self._ball_starts = np.argsort(self.leaders), sizes_to_offsets(
            self.sizes
        )

    def units(self, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows] / self.norms[rows][..., None]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self._by_ball[concat_ranges(self._ball_starts[nodes], self.sizes[nodes])]

    def _least_cosines(self, max_angles: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's cosine to the node of any ball in range, allowing for float32 error."""
        return (np.cos(np.minimum(max_angles + self.radii.max(), np.pi)) - 1e-4).astype(
            np.float32
        )[:, None]

    def _in_reach(
        self,
        queries: np.ndarray,
        max_angles: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
    ) -> Pairs:
        angles = np.empty(len(nodes))
        for block in steps(len(nodes), _MAX_MATRIX_CELLS // queries.shape[1]):
            angles[block] = _cosines_to_angles(
                np.einsum(
                    "nd,nd->n", queries[query_ids[block]], self.units(nodes[block])
                )
            )
        in_range = angles - self.radii[nodes] <= max_angles[query_ids]
        return query_ids[in_range], nodes[in_range]

    def scan(self, queries: np.ndarray, max_angles: np.ndarray) -> Iterator[Pairs]:
        """Yield (query, node) pairs for every ball within each query's maximum angle, using brute-force search."""
        for block in steps(len(queries), _MAX_MATRIX_CELLS // len(self.ids)):
            is_near = queries[block].astype(
                np.float32
            ) @ self.graph.vectors.T >= self._least_cosines(max_angles[block])
            query_ids, nodes = np.divmod(
                np.flatnonzero(is_near & (self.sizes > 0)), len(self.ids)
            )
            yield self._in_reach(queries, max_angles, block.start + query_ids, nodes)

    def search(
        self, queries: np.ndarray, max_angles: np.ndarray, beam_width: int
    ) -> tuple[Pairs, np.ndarray]:
        """Search the graph and return the (query, node) pairs in range, with a mask of saturated queries.

        A query is saturated if its beam may be too narrow to hold every ball in range. Its pairs are omitted.
        """
        query_ids = []
        nodes = []
        saturated = np.ones(len(queries), bool)
        for block in steps(
            len(queries),
            min(
                _QUERY_BATCH_SIZE, _MAX_MATRIX_CELLS // (beam_width * queries.shape[1])
            ),
        ):
            neighbours = self.graph.search(queries[block], beam_width)
            cosines = (
                self.graph.vectors[neighbours]
                @ queries[block, :, None].astype(np.float32)
            )[:, :, 0]
            is_near = (cosines >= self._least_cosines(max_angles[block])) & (
                neighbours >= 0
            )
            saturated[block] = is_near[:, -1]
            rows, columns = np.nonzero(is_near & ~saturated[block, None])
            query_ids.append(block.start + rows)
            nodes.append(neighbours[rows, columns])
        return (
            self._in_reach(
                queries, max_angles, np.concatenate(query_ids), np.concatenate(nodes)
            ),
            saturated,
        )


def _sample_audit_queries(
    shard: _Shard, queries: np.ndarray, max_angle: float, sample_size: int
) -> np.ndarray:
    """Sample real queries and add synthetic ones by rotating nodes by just under ``max_angle``.

    The synthetic queries are needed because most real queries have no match.
    """
    rng = np.random.default_rng(0)
    node_vectors = shard.units(rng.choice(shard.nodes, sample_size))
    orthogonal = rng.normal(size=node_vectors.shape)
    orthogonal -= (
        node_vectors * np.einsum("nd,nd->n", orthogonal, node_vectors)[:, None]
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = (
        math.cos(0.99 * max_angle) * node_vectors
        + math.sin(0.99 * max_angle) * orthogonal
    )
    return np.vstack([queries[rng.permutation(len(queries))[:sample_size]], rotated])


def _search_with_recall_audit(
    source: _Shard, target: _Shard, max_angle: float, settings: SearchSettings
) -> tuple[Pairs, np.ndarray]:
    """Return candidate node pairs and the source nodes that need a full scan.

    If no beam width passes the recall audit, every source node needs a full scan.
    """
    queries = source.units(source.nodes)
    audit_queries = _sample_audit_queries(
        target, queries, max_angle, settings.audit_queries
    )
    max_angles = np.full(len(audit_queries), max_angle)
    exact_counts = sum(
        np.bincount(query_ids, minlength=len(audit_queries))
        for query_ids, _ in target.scan(audit_queries, max_angles)
    )
    beam_width = settings.beam
    while beam_width < len(target.nodes):
        (query_ids, _), saturated = target.search(audit_queries, max_angles, beam_width)
        if len(query_ids) >= settings.min_recall * exact_counts[~saturated].sum():
            (query_ids, nodes), saturated = target.search(
                queries, max_angle + source.radii[source.nodes], beam_width
            )
            return (source.nodes[query_ids], nodes), source.nodes[saturated]
        beam_width = math.ceil(1.3 * beam_width)
    return (source.nodes[:0], source.nodes[:0]), source.nodes


def _iter_candidate_pairs(
    left: _Shard, right: _Shard, max_angle: float, settings: SearchSettings
) -> Iterator[Pairs]:
    """Yield deduplicated candidate ball pairs from both search directions, in batches of bounded size."""
    forward, saturated_left = _search_with_recall_audit(
        left, right, max_angle, settings
    )
    backward, saturated_right = (
        (forward, saturated_left)
        if left is right
        else _search_with_recall_audit(right, left, max_angle, settings)
    )
    left_nodes, right_nodes = np.unique(np.hstack([forward, backward[::-1]]), axis=1)
    unscanned = ~np.isin(left_nodes, saturated_left) & ~np.isin(
        right_nodes, saturated_right
    )
    yield left_nodes[unscanned], right_nodes[unscanned]
    for query_ids, nodes in right.scan(
        left.units(saturated_left), max_angle + left.radii[saturated_left]
    ):
        yield saturated_left[query_ids], nodes
    for query_ids, nodes in left.scan(
        right.units(saturated_right), max_angle + right.radii[saturated_right]
    ):
        unscanned = ~np.isin(nodes, saturated_left)
        yield nodes[unscanned], saturated_right[query_ids[unscanned]]


class _LinkAccumulator:
    """Accumulates verified links between two shards, tracking per-vector counts and which balls are connected."""

    def __init__(self, left: _Shard, right: _Shard, threshold: float) -> None:
        self.left = left
        self.right = right
        self.threshold = threshold
        self.shift = len(left.ids)
        self.leaders = np.concatenate([left.leaders, self.shift + right.leaders])
        self.roots = np.arange(len(self.leaders))
        self.per_vector, self.per_ball = np.zeros((2, len(self.leaders)), np.int64)
        if left is right:
            self.roots[: self.shift], self.per_ball[: self.shift] = (
                left.leaders,
                left.sizes - 1,
            )

    def add(self, left_nodes: np.ndarray, right_nodes: np.ndarray) -> None:
        """Verify and record ball pairs: in bulk if even their farthest members must link, otherwise per member."""
        angles = _cosines_to_angles(
            np.einsum(
                "nd,nd->n", self.left.units(left_nodes), self.right.units(right_nodes)
            )
        )
        linked = angles + self.left.radii[left_nodes] + self.right.radii[
            right_nodes
        ] + _TOLERANCE <= math.acos(self.threshold)
        np.add.at(
            self.per_ball, left_nodes[linked], self.right.sizes[right_nodes[linked]]
        )
        np.add.at(
            self.per_ball,
            self.shift + right_nodes[linked],
            self.left.sizes[left_nodes[linked]],
        )
        unresolved = np.flatnonzero(~linked)
        unresolved = unresolved[np.argsort(left_nodes[unresolved])]
        for pairs in (unresolved[run] for run in runs(left_nodes[unresolved])):
            linked[pairs] = self._add_members(left_nodes[pairs[:1]], right_nodes[pairs])
        union_sets(self.roots, left_nodes[linked], self.shift + right_nodes[linked])

    def _add_members(
        self, left_node: np.ndarray, right_nodes: np.ndarray
    ) -> np.ndarray:
        left_members = self.left.members(left_node)
        right_members = self.right.members(right_nodes)
        vectors = self.right.vectors[right_members]
        norms = self.right.norms[right_members]
        counts = 0
        for rows in (
            left_members[block]
            for block in steps(
                len(left_members), _MAX_MATRIX_CELLS // len(right_members)
            )
        ):
            linked = (
                self.left.vectors[rows]
                @ vectors.T
                / np.outer(self.left.norms[rows], norms)
                >= self.threshold
            )
            self.per_vector[rows] += linked.sum(axis=1)
            counts += linked.sum(axis=0)
        self.per_vector[self.shift + right_members] += counts
        return (
            np.add.reduceat(
                counts, sizes_to_offsets(self.right.sizes[right_nodes])[:-1]
            )
            > 0
        )

    def result(self) -> pa.RecordBatch:
        ids = np.concatenate([self.left.ids, self.right.ids])
        counts = self.per_vector + self.per_ball[self.leaders]
        return pa.record_batch(
            {"vec_id": ids, "n_links": counts, "reaches": ids[self.roots]}
        ).filter(counts > 0)


def _link_shards(
    batches, folder: str, threshold: float, settings: SearchSettings
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_pylist()):
        shards = {
            n: _Shard(f"{folder}/{pair['dimensions']}-{n}.arrow")
            for n in {pair["shard"], pair["other"]}
        }
        left = shards[pair["shard"]]
        right = shards[pair["other"]]
        accumulator = _LinkAccumulator(left, right, threshold)
        for left_nodes, right_nodes in _iter_candidate_pairs(
            left, right, math.acos(threshold) + _TOLERANCE, settings
        ):
            if left is right:
                left_nodes, right_nodes = (
                    left_nodes[left_nodes < right_nodes],
                    right_nodes[left_nodes < right_nodes],
                )
            for block in steps(
                len(left_nodes), _MAX_MATRIX_CELLS // pair["dimensions"]
            ):
                accumulator.add(left_nodes[block], right_nodes[block])
        yield accumulator.result()


def _assign_shards(embeddings: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return the valid vectors with their ``dimensions`` and ``shard``. Broadcasts one row per vector length."""
    typed_df = embeddings.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    vectors = typed_df.filter("vec_id IS NOT NULL").withColumn(
        "dimensions", size("vector")
    )
    min_shards = f"ceil(count(*) * dimensions / {settings.max_shard_values})"
    target_shards = f"ceil(sqrt(count(*) / {settings.first_shard_rows}))"
    shard_counts = vectors.groupBy("dimensions").agg(
        expr(f"greatest({min_shards}, {target_shards}) AS shards")
    )
    valid_df = vectors.filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    return valid_df.join(broadcast(shard_counts), "dimensions").selectExpr(
        "dimensions",
        "pmod(xxhash64(vec_id), shards) AS shard",
        "vec_id",
        "xxhash64(vector) AS digest",
        "vector",
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    The input needs ``vec_id`` and ``embedding``. Other columns are ignored, and empty input gives an empty result.
    Vectors are linked only if their cosine similarity is at least ``threshold``. ``component_id`` is the smallest
    id in the connected component, and that vector is kept.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. Rows with the same id are deduplicated to one vector, chosen by its hash,
    and all receive its result. A row with a null id has no links and no component, and is kept.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    spark = embeddings.sparkSession
    folder = resolve_task_folder(spark)
    ship_package(spark)

    def write_shard(key, table):
        return _write_shard(key, table, folder, threshold, settings.degree)

    num_partitions = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    by_shard = (
        _assign_shards(embeddings, settings)
        .repartition(num_partitions, "dimensions", "shard")
        .groupBy("dimensions", "shard")
    )
    shards = materialize_to_parquet(
        by_shard.applyInArrow(write_shard, "dimensions long, shard long")
    )
    shard_pairs = shards.join(
        shards.withColumnRenamed("shard", "other"), "dimensions"
    ).filter("shard <= other")
    link_shards = partial(
        _link_shards, folder=folder, threshold=threshold, settings=settings
    )
    links = materialize_to_parquet(
        shard_pairs.repartition(num_partitions).mapInArrow(
            link_shards, "vec_id long, n_links long, reaches long"
        )
    )

    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        links.select("vec_id", "reaches")
    ).withColumnRenamed("node", "vec_id")
    ids = embeddings.selectExpr("cast(vec_id AS long) AS vec_id")
    return (
        ids.join(link_counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "component IS NULL AS kept",
        )
    )
