"""Vectorized BK-trees for Hamming distance search over 64-bit values, stored in flat arrays.

Each edge is labelled with the child's distance to its parent. By the triangle inequality, a query
at distance d from a node can only match in subtrees with edge labels in [d - radius, d + radius].
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 2**16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root.

    ``edges`` holds sorted keys (parent * 65 + distance); ``children`` holds each edge's child node.
    """

    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, values: np.ndarray) -> "Forest":
        """Build the trees level by level; the first value mapped to an edge becomes its child."""
        order = np.lexsort((values, buckets))
        buckets, values = buckets[order], values[order]
        parents = np.searchsorted(buckets, buckets)
        nodes = np.flatnonzero(parents != np.arange(len(values)))
        parents = parents[nodes]
        edges, children = [nodes[:0]], [nodes[:0]]
        while len(nodes):
            keys = parents * _NUM_DISTANCES + hamming_distance(
                values[nodes], values[parents]
            )
            new_edges, first_idx, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(nodes[first_idx])
            parents = nodes[first_idx][inverse]
            nodes, parents = nodes[nodes != parents], parents[nodes != parents]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(buckets, values, edges[order], children[order])

    def search(
        self, buckets: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all same-bucket (query, node) index pairs within ``radius``, in bounded batches."""
        queries = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(queries, np.searchsorted(self.buckets, buckets[queries]))]
        while stack:
            queries, nodes = stack.pop()
            distance = hamming_distance(values[queries], self.values[nodes])
            yield queries[distance <= radius], nodes[distance <= radius]
            key_base = nodes * _NUM_DISTANCES
            edge_start = np.searchsorted(
                self.edges, key_base + np.maximum(distance - radius, 0)
            )
            edge_end = np.searchsorted(
                self.edges, key_base + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            )
            counts = edge_end - edge_start
            edge_idx = np.arange(counts.sum()) + np.repeat(
                edge_end - counts.cumsum(), counts
            )
            queries = np.repeat(queries, counts)
            nodes = self.children[edge_idx]
            for start in range(0, len(queries), _VISITS_AT_ONCE):
                batch = slice(start, start + _VISITS_AT_ONCE)
                stack.append((queries[batch], nodes[batch]))
