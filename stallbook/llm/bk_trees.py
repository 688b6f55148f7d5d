"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, with multiple trees stored in shared flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stallbook.llm.arrays import concat_ranges, steps

# Edge keys are ``parent * _NUM_EDGE_LABELS + distance``. Distances are at most 64, so a range search
# never reaches another parent's edges.
_NUM_EDGE_LABELS = 256
_MAX_FRONTIER_SIZE = 1 << 15


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """A forest of BK-trees. A node has at most one subtree per Hamming distance, holding all descendants at that distance."""

    fingerprints: np.ndarray
    trees: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, tree_ids: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build all trees level by level, inserting each fingerprint into its tree in input order."""
        unique_tree_ids, roots, tree_indices = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending = np.arange(len(tree_ids))
        parents = roots[tree_indices]
        edges, children = [], []
        while len(pending):
            pending, parents = pending[pending != parents], parents[pending != parents]
            edge_keys = parents * _NUM_EDGE_LABELS + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = children[-1][edge_indices]
        order = np.argsort(edges := np.concatenate(edges))
        return cls(
            fingerprints,
            unique_tree_ids,
            roots,
            edges[order],
            np.concatenate(children)[order],
        )

    def within(
        self, tree_ids: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree for nodes within ``radius``, yielding query and node indices in bounded batches.

        By the triangle inequality, an edge can only lead to a match if its label is within ``radius`` of the
        distance between the query and the edge's parent node.
        """
        stack = [
            (np.arange(len(queries)), self.roots[np.searchsorted(self.trees, tree_ids)])
        ]
        while stack:
            query_indices, nodes = stack.pop()
            distances = hamming_distance(
                queries[query_indices], self.fingerprints[nodes]
            )
            yield query_indices[distances <= radius], nodes[distances <= radius]
            edge_keys = nodes * _NUM_EDGE_LABELS + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            sizes = np.searchsorted(self.edges, edge_keys + radius, "right") - starts
            query_indices, nodes = (
                np.repeat(query_indices, sizes),
                self.children[concat_ranges(starts, sizes)],
            )
            stack.extend(
                (query_indices[batch], nodes[batch])
                for batch in steps(len(nodes), _MAX_FRONTIER_SIZE)
            )
