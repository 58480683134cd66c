"""An array-backed k-d tree for partitioning a nearest-neighbour search and searching each cell."""

import numpy as np

_LEAF_SIZE = 32
_QUERY_BLOCK_SIZE = 256


class KdTree:
    """A k-d tree that partitions points by median splits into at least ``min_leaves`` leaves.

    Node 1 is the root, and node n has the children 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, min_leaves: int) -> None:
        self.depth = max(min_leaves - 1, 0).bit_length()
        self.leaves = 2**self.depth
        self._axis = np.zeros(self.leaves, dtype=np.intp)
        self._cut = np.full(self.leaves, np.inf)
        self._low = np.full((2 * self.leaves, points.shape[1]), np.inf)
        self._high = -self._low
        points_by_node = {1: _shear_to_break_ties(points)}
        for node in range(1, self.leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self._axis[node] = node_points.std(axis=0).argmax()
                self._cut[node] = np.median(node_points[:, self._axis[node]])
            is_right = node_points[:, self._axis[node]] > self._cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        sheared = _shear_to_break_ties(points)
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (sheared[rows, self._axis[node]] > self._cut[node])
        return node - self.leaves

    def cover(self, leaf_idx: np.ndarray, points: np.ndarray) -> None:
        """Expand the bounding boxes of the leaves and their ancestors to contain the points."""
        np.minimum.at(self._low, leaf_idx + self.leaves, points)
        np.maximum.at(self._high, leaf_idx + self.leaves, points)
        for level in reversed(range(self.depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            self._low[nodes] = np.minimum(
                self._low[2 * nodes], self._low[2 * nodes + 1]
            )
            self._high[nodes] = np.maximum(
                self._high[2 * nodes], self._high[2 * nodes + 1]
            )

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) indexes where the leaf's box is closer than the point's radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            point_idx = point_idx.repeat(2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            coords = points[point_idx]
            axis_distances = np.maximum(
                np.maximum(self._low[node] - coords, coords - self._high[node]), 0
            )
            within_radius = _euclidean_norm(axis_distances) < radii[point_idx]
            point_idx = point_idx[within_radius]
            node = node[within_radius]
        return point_idx, node - self.leaves


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each query's ``k`` nearest points, nearest first."""
    tree = KdTree(points, len(points) // max(_LEAF_SIZE, 2 * k))
    leaf_idx = tree.leaf_of(points)
    tree.cover(leaf_idx, points)

    # Store each leaf's points in one row, padded with a sentinel point at infinity.
    order = np.argsort(leaf_idx, kind="stable")
    slots = np.arange(len(points)) - np.searchsorted(leaf_idx[order], leaf_idx[order])
    members = np.full((tree.leaves, max(slots.max() + 1, k)), len(points))
    members[leaf_idx[order], slots] = order
    leaf_points = np.vstack([points, np.full(points.shape[1], np.inf)])[members]

    indexes, distances = [], []
    for start in range(0, len(queries), _QUERY_BLOCK_SIZE):
        block = queries[start : start + _QUERY_BLOCK_SIZE]
        same_leaf_distances = _euclidean_norm(
            leaf_points[tree.leaf_of(block)] - block[:, None]
        )
        radii = (
            np.sort(same_leaf_distances, axis=1)[:, k - 1] * (1 + 1e-9)
            + np.finfo(float).tiny
        )
        query_idx, visited = tree.leaves_within(block, radii)
        distance = _euclidean_norm(leaf_points[visited] - block[query_idx, None])
        pair, slot = np.nonzero(distance < radii[query_idx, None])
        query_idx = query_idx[pair]
        point_idx = members[visited[pair], slot]
        distance = distance[pair, slot]
        query_offsets = np.searchsorted(query_idx, np.arange(len(block)))
        top_k = np.lexsort((distance, query_idx))[query_offsets[:, None] + np.arange(k)]
        indexes.append(point_idx[top_k])
        distances.append(distance[top_k])
    return np.vstack(indexes), np.vstack(distances)


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def _shear_to_break_ties(points: np.ndarray) -> np.ndarray:
    """Apply a small shear so that a split can separate points that share a coordinate."""
    shear = 1e-6 * np.exp(-np.arange(points.shape[1]) / 7)
    return points + (points * shear).sum(axis=1, keepdims=True)
