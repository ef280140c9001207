"""Vectorized Burkhard-Keller trees (BK-trees) for Hamming distance search over 64-bit fingerprints.

A node has at most one child per distance, and every node in that child's subtree is exactly that distance from it.
A query at distance d from a node therefore only needs to follow the edges from d - radius to d + radius.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm.columnar import offsets, concat_ranges

# A serialized tree is a list of nodes, root first, where ``parent`` is an index into that list.
TREE = "array<struct<fingerprint: long, parent: int, distance: int>>"

# Distances range from 0 to 64, so each edge has a unique integer key: parent * EDGES_PER_NODE + distance.
EDGES_PER_NODE = 65


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class Forest:
    """Multiple BK-trees stored in flat arrays. Tree t occupies ``bounds[t]:bounds[t + 1]``, root first."""

    bounds: np.ndarray
    fingerprints: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def grow(cls, fingerprint_lists: pa.ListArray) -> Forest:
        """Build one tree per list of distinct fingerprints, level by level. Equivalent to sequential insertion."""
        sizes = pc.list_value_length(fingerprint_lists).to_numpy()
        bounds = offsets(sizes)
        fingerprints = fingerprint_lists.flatten().to_numpy()
        parents = np.repeat(bounds[:-1], sizes)
        distances = np.zeros(len(fingerprints), np.int64)
        pending = np.flatnonzero(parents != np.arange(len(parents)))
        while pending.size:
            distances[pending] = hamming(
                fingerprints[pending], fingerprints[parents[pending]]
            )
            edge_keys = parents[pending] * EDGES_PER_NODE + distances[pending]
            _, first_indices, inverse_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            children = pending[first_indices][inverse_indices]
            has_collision = children != pending
            pending = pending[has_collision]
            parents[pending] = children[has_collision]
        return cls(bounds, fingerprints, parents, distances)

    @classmethod
    def from_arrow(cls, trees: pa.ListArray) -> Forest:
        sizes = pc.list_value_length(trees).to_numpy()
        fingerprints, parents, distances = (
            field.to_numpy() for field in trees.flatten().flatten()
        )
        bounds = offsets(sizes)
        return cls(
            bounds, fingerprints, parents + np.repeat(bounds[:-1], sizes), distances
        )

    def to_arrow(self) -> pa.ListArray:
        parents = self.parents - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        fields = [
            self.fingerprints,
            parents.astype(np.int32),
            self.distances.astype(np.int32),
        ]
        nodes = pa.StructArray.from_arrays(
            fields, ["fingerprint", "parent", "distance"]
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), nodes)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs within ``radius``. Query i searches tree ``tree_indices[i]``."""
        children = np.flatnonzero(self.distances)
        edge_keys = self.parents[children] * EDGES_PER_NODE + self.distances[children]
        sort_order = np.argsort(edge_keys)
        children = children[sort_order]
        edge_keys = edge_keys[sort_order]

        nodes = self.bounds[tree_indices]
        matches = [np.empty((2, 0), np.int64)]
        while nodes.size:
            distances = hamming(queries, self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append(
                np.stack([queries[is_match], self.fingerprints[nodes[is_match]]])
            )
            start = np.searchsorted(
                edge_keys, nodes * EDGES_PER_NODE + np.maximum(distances - radius, 0)
            )
            stop = np.searchsorted(
                edge_keys,
                nodes * EDGES_PER_NODE + np.minimum(distances + radius, 64),
                "right",
            )
            queries = np.repeat(queries, stop - start)
            nodes = children[concat_ranges(start, stop - start)]
        return tuple(np.hstack(matches))
