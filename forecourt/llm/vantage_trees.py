"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance."""

import numpy as np


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


class VantageTree:
    """Partitions distinct `points` into `leaves` of at most `leaf_size`, whose regions cover the whole space.

    Each node has a vantage point and a radius, the median distance to that point. Points within the radius go to
    the inner child and the rest to the outer child, which is stored directly after the inner child.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        nodes, queue = [], [points]
        for i, node_points in enumerate(queue):
            queue[i] = None
            if len(node_points) <= leaf_size:
                nodes.append((0, 0, ~len(self.leaves)))
                self.leaves.append(node_points)
                continue
            vantage = node_points[len(node_points) // 2]
            distances = hamming_distances(node_points, vantage)
            cumulative_counts = np.bincount(distances)[:-1].cumsum()
            radius = np.abs(2 * cumulative_counts - len(node_points)).argmin()
            nodes.append((vantage, radius, len(queue)))
            queue += node_points[distances <= radius], node_points[distances > radius]
        vantages, radii, inner = zip(*nodes)
        self._vantages = np.array(vantages, np.uint64)
        self._radii = np.array(radii)
        self._inner = np.array(inner)

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and leaf indices for every leaf that may be within `max_distance` bits of a query.

        By the triangle inequality, the distances from a vantage point to a query and to its match differ by at
        most `max_distance`. A child is therefore visited only if the query is inside it or that close to its boundary.
        """
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        results = []
        while True:
            inner = self._inner[nodes]
            is_leaf = inner < 0
            results.append(np.stack([query_idx[is_leaf], ~inner[is_leaf]]))
            if is_leaf.all():
                return tuple(np.concatenate(results, axis=1))
            margins = (
                hamming_distances(queries[query_idx], self._vantages[nodes])
                - self._radii[nodes]
            )
            visit_inner = ~is_leaf & (margins <= max_distance)
            visit_outer = ~is_leaf & (margins > -max_distance)
            query_idx = np.append(query_idx[visit_inner], query_idx[visit_outer])
            nodes = np.append(inner[visit_inner], inner[visit_outer] + 1)

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query."""
        query_idx, leaf_idx = self.reach(queries, 0)
        return leaf_idx[query_idx.argsort()]
