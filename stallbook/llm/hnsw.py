"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Insertions and searches are batched so that each step is a single vectorized NumPy call.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stallbook.llm.arrays import concat_ranges, steps

_BATCH_SIZE = 512
# Beam entries are packed integers that sort by distance: 32 distance bits, 31 node id bits and an unexpanded flag.
_EMPTY_ENTRY = np.int64(0x7FFFFFFF_FFFFFFFE)


def _encode_beam_entries(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    distances = np.float32(2) - np.einsum(
        "qnd,qd->qn", vectors.take(nodes, axis=0), queries
    )
    entries = distances.view(np.int32).astype(np.int64) << 32 | (nodes << 1 | 1)
    entries[nodes < 0] = _EMPTY_ENTRY
    return entries


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's ``beam_width`` best nodes in one layer, nearest first and padded with -1."""
    result = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    result[:, : entry_points.shape[1]] = np.sort(
        _encode_beam_entries(vectors, queries, entry_points)
    )
    beams = result.copy()
    active = np.arange(len(queries))
    while len(active):
        rows = np.arange(len(active))
        best = (beams & 1).argmax(axis=1)
        beams[rows, best] &= ~1
        merged = np.sort(
            np.hstack(
                [
                    beams,
                    _encode_beam_entries(
                        vectors,
                        queries[active],
                        links[_decode_node_ids(beams[rows, best])],
                    ),
                ]
            )
        )
        merged[:, 1:][merged[:, 1:] >> 1 == merged[:, :-1] >> 1] = _EMPTY_ENTRY
        beams = np.sort(merged)[:, :beam_width]
        has_unexpanded = (beams & 1).any(axis=1)
        result[active[~has_unexpanded]] = beams[~has_unexpanded]
        beams = beams[has_unexpanded]
        active = active[has_unexpanded]
    return _decode_node_ids(result)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` neighbours per node, preferring those closer to the node than to any already selected."""
    candidates = _decode_node_ids(
        np.sort(_encode_beam_entries(vectors, vectors[nodes], candidates))
    )[:, : 3 * count]
    points = vectors[candidates]
    dominates = (
        points @ points.transpose(0, 2, 1)
        > np.einsum("qnd,qd->qn", points, vectors[nodes])[:, None, :]
    )
    pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return np.take_along_axis(
        candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
    )


def _connect_nodes(
    vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    """Add bidirectional links between new nodes and their neighbours, pruning links beyond the maximum degree."""
    max_degree = links.shape[1]
    neighbours = _select_diverse_neighbours(vectors, nodes, candidates, max_degree // 2)
    links[nodes, : neighbours.shape[1]] = neighbours
    sources = np.tile(nodes, neighbours.shape[1])
    targets = neighbours.T.reshape(-1)
    missing_backlinks = np.flatnonzero(
        (targets >= 0) & (links[targets] != sources[:, None]).all(axis=1)
    )
    missing_backlinks = missing_backlinks[
        np.argsort(targets[missing_backlinks], kind="stable")
    ]
    affected_nodes, rows, counts = np.unique(
        targets[missing_backlinks], return_inverse=True, return_counts=True
    )
    slots = concat_ranges((links[affected_nodes] >= 0).sum(axis=1), counts)
    in_bounds = slots < 2 * max_degree
    extended_links = np.pad(
        links[affected_nodes], ((0, 0), (0, max_degree)), constant_values=-1
    )
    extended_links[rows[in_bounds], slots[in_bounds]] = sources[missing_backlinks][
        in_bounds
    ]
    links[affected_nodes] = extended_links[:, :max_degree]
    degrees = (extended_links >= 0).sum(axis=1)
    overflow_rows = np.argsort(degrees)[np.count_nonzero(degrees <= max_degree) :]
    for batch in (
        overflow_rows[block] for block in steps(len(overflow_rows), _BATCH_SIZE)
    ):
        links[affected_nodes[batch]] = _select_diverse_neighbours(
            vectors,
            affected_nodes[batch],
            extended_links[batch, : degrees[batch[-1]]],
            max_degree,
        )


@dataclass(frozen=True)
class HnswGraph:
    """HNSW index. ``layers[0]`` links all nodes, and each higher layer links a prefix of the layer below."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def descend(
        self, queries: np.ndarray, beam_width: int, num_layers: int
    ) -> list[np.ndarray]:
        """Return the nearest nodes in each of the lowest ``num_layers`` layers, searching higher layers greedily."""
        layer_results = [np.zeros((len(queries), 1), np.int32)]
        for level in reversed(range(len(self.layers))):
            width = beam_width if level < num_layers else 1
            layer_results.insert(
                0,
                _beam_search(
                    self.vectors, self.layers[level], queries, layer_results[0], width
                ),
            )
        return layer_results[:num_layers]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's ``beam_width`` approximate nearest neighbours, nearest first and padded with -1."""
        return self.descend(queries.astype(np.float32), beam_width, 1)[0]


def _fold(
    unit_vectors: np.ndarray,
    batch: np.ndarray,
    nearest: np.ndarray,
    merge_threshold: float,
) -> np.ndarray:
    """Assign each vector in a batch a leader: a similar graph node, a similar earlier batch vector, or itself."""
    leaders = np.where(
        np.einsum("nd,nd->n", unit_vectors[batch], unit_vectors[nearest])
        >= merge_threshold,
        nearest,
        batch,
    )
    is_similar = np.triu(
        unit_vectors[batch] @ unit_vectors[batch].T >= merge_threshold, 1
    )
    for row in np.flatnonzero(is_similar.any(axis=1)):
        if leaders[row] == batch[row]:
            leaders[is_similar[row] & (leaders == batch)] = batch[row]
    return leaders


def build_graph(
    unit_vectors: np.ndarray, degree: int, merge_threshold: float
) -> tuple[HnswGraph, np.ndarray]:
    """Index randomly ordered unit vectors, returning the graph and each vector's leader (representative node).

    A vector whose cosine similarity to a node is at least ``merge_threshold`` is assigned to that node instead of
    being inserted. Otherwise, a cluster of near-duplicates would link only to itself and trap searches that enter it.
    """
    layer_sizes = [len(unit_vectors)]
    while layer_sizes[-1] >= 2 * degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    graph = HnswGraph(
        unit_vectors.astype(np.float32),
        [np.full((size, 2 * degree), -1, np.int32) for size in layer_sizes],
    )
    leaders, num_processed = np.arange(len(unit_vectors)), 1
    while num_processed < len(unit_vectors):
        num_layers = sum(size > num_processed for size in layer_sizes)
        batch = np.arange(
            num_processed,
            min(num_processed + _BATCH_SIZE, layer_sizes[num_layers - 1]),
            dtype=np.int32,
        )
        layer_results = graph.descend(graph.vectors[batch], 2 * degree, num_layers)
        leaders[batch] = _fold(
            unit_vectors, batch, layer_results[0][:, 0], merge_threshold
        )
        is_leader = leaders[batch] == batch
        if len(nodes := batch[is_leader]):
            similarities = graph.vectors[nodes] @ graph.vectors[nodes].T - 3 * np.eye(
                len(nodes), dtype=np.float32
            )
            batch_neighbours = nodes[
                np.argsort(-similarities, axis=1)[:, : min(degree, len(nodes) - 1)]
            ]
            for links, candidates in zip(graph.layers, layer_results):
                _connect_nodes(
                    graph.vectors,
                    links,
                    nodes,
                    np.hstack([candidates[is_leader], batch_neighbours]),
                )
        num_processed += len(batch)
    return graph, leaders
