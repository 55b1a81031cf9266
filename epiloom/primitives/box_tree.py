"""A k-d tree over points that may have missing coordinates (NaN).

The similarity join uses one to route rows to regions, and another inside each task to search its region.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1
NO_POINT = -1
_LEAF_SIZE = 192
# Maximum number of query-point distances held in memory at once.
_PAIRS_PER_BATCH = 250_000


@dataclass
class BoxTree:
    """An array-backed k-d tree with optional bounding boxes.

    Node ``i`` routes a point to ``child[i] + 1`` if ``point[axis[i]] > cut[i]``, and to ``child[i]`` otherwise.
    After ``enclose``, ``low`` and ``high`` hold each node's bounding box (NaN on axes where all its points are
    missing a value), and ``complete`` marks the axes with no missing values.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    complete: np.ndarray | None = None

    @classmethod
    def grow(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["BoxTree", dict[int, np.ndarray]]:
        """Build a tree with at most ``leaf_size`` distinct points per leaf; also return each leaf's point indices."""
        splits = []
        leaves = {}
        queue = [np.arange(len(points))]
        coords_by_axis = np.ascontiguousarray(points.T)
        for node, indices in enumerate(queue):
            split = (
                _choose_split(coords_by_axis.take(indices, axis=1))
                if len(indices) > leaf_size
                else None
            )
            if split is None:
                splits.append((0, 0.0, NO_CHILD))
                leaves[node] = indices
            else:
                splits.append((*split, len(queue)))
                goes_right = coords_by_axis[split[0]].take(indices) > split[1]
                queue += [indices[~goes_right], indices[goes_right]]
        return cls(*map(np.array, zip(*splits))), leaves

    @classmethod
    def around(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["BoxTree", dict[int, np.ndarray]]:
        """Build a tree with ``grow`` and compute its bounding boxes from the same points."""
        tree, leaves = cls.grow(points, leaf_size)
        points_by_leaf = points[np.concatenate(list(leaves.values()))]
        offsets = np.cumsum([0, *map(len, leaves.values())])[:-1]
        tree.enclose(
            np.array(list(leaves)),
            low=np.fmin.reduceat(points_by_leaf, offsets),
            high=np.fmax.reduceat(points_by_leaf, offsets),
            complete=np.logical_and.reduceat(~np.isnan(points_by_leaf), offsets),
        )
        return tree, leaves

    def enclose(
        self,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        complete: np.ndarray,
    ) -> None:
        """Set the bounding boxes of the non-empty leaves and propagate them up to the root."""
        shape = (len(self.child), low.shape[1])
        self.low, self.high, self.complete = (
            np.full(shape, np.nan),
            np.full(shape, np.nan),
            np.ones(shape, bool),
        )
        self.low[leaves], self.high[leaves], self.complete[leaves] = low, high, complete
        for node in np.flatnonzero(self.child != NO_CHILD)[::-1]:
            left = self.child[node]
            right = self.child[node] + 1
            self.low[node] = np.fmin(self.low[left], self.low[right])
            self.high[node] = np.fmax(self.high[left], self.high[right])
            self.complete[node] = self.complete[left] & self.complete[right]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf each point is routed to. A missing coordinate always routes to the left child."""
        return self._descend(
            len(points),
            lambda rows, nodes: points[rows, self.axis[nodes]] > self.cut[nodes],
        )

    def promising_leaf(
        self, points: np.ndarray, required_axes: np.ndarray
    ) -> np.ndarray:
        """Return, for each point, a leaf likely to contain near neighbours with a value on its required axis."""

        def right_is_closer(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            left, right = (
                self._least_distance(
                    self.child[nodes] + side, points[rows], required_axes[rows]
                )
                for side in (0, 1)
            )
            # Missing coordinates loosen the lower bound, making those points appear closer than they are.
            return (right <= left) | (np.isinf(self.cut[nodes]) & np.isfinite(right))

        return self._descend(len(points), right_is_closer)

    def leaves_within(
        self, points: np.ndarray, required_axes: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points that may have a neighbour in it below their limit.

        ``limits`` holds squared distances. The caller may lower them between leaves.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            rows = rows[
                self._least_distance(
                    node, points.take(rows, axis=0), required_axes.take(rows)
                )
                < limits[rows]
            ]
            if len(rows) and self.child[node] == NO_CHILD:
                yield node, rows
            elif len(rows):
                stack += [(self.child[node], rows), (self.child[node] + 1, rows)]

    def _descend(self, count: int, goes_right: Callable) -> np.ndarray:
        nodes = np.zeros(count, np.int64)
        while len(rows := np.flatnonzero(self.child[nodes] != NO_CHILD)):
            nodes[rows] = self.child[nodes[rows]] + goes_right(rows, nodes[rows])
        return nodes

    def _least_distance(
        self, nodes: np.ndarray | int, points: np.ndarray, required_axes: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on ``squared_distances`` to a node's eligible points, or infinity if it has none."""
        gaps = np.maximum(self.low[nodes] - points, points - self.high[nodes])
        num_shared_axes = np.count_nonzero(~np.isnan(gaps), axis=1)
        min_gaps = np.fmax(gaps, 0.0) * self.complete[nodes]
        bound = np.einsum("ij,ij->i", min_gaps, min_gaps) * (
            points.shape[1] / np.maximum(num_shared_axes, 1)
        )
        return np.where(
            (num_shared_axes > 0) & ~np.isnan(self.low[nodes, required_axes]),
            bound,
            np.inf,
        )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances over the axes present in both points, rescaled to all axes.

    The arrays broadcast, with coordinates last. The distance is infinite for a pair without a common axis.
    """
    squared_diffs = np.square(points - others)
    ones = np.ones(squared_diffs.shape[-1])
    num_shared = ~np.isnan(squared_diffs) @ ones
    return np.where(
        num_shared > 0,
        np.fmax(squared_diffs, 0.0) @ ones * (len(ones) / np.maximum(num_shared, 1)),
        np.inf,
    )


def find_nearest_points(
    queries: np.ndarray,
    required_axes: np.ndarray,
    limits: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each query's k nearest points below its limit.

    Indices are padded with ``NO_POINT`` when fewer than k points qualify.
    """
    knn_distances = np.repeat(limits[:, None], k, axis=1)
    knn_indices = np.full((len(queries), k), NO_POINT)
    if len(points) == 0 or len(queries) == 0:
        return knn_distances, knn_indices
    tree, leaves = BoxTree.around(points, _LEAF_SIZE)
    query_terms, point_terms = _lower_bound_terms(queries, points)

    def compute_distances(rows: np.ndarray, found: np.ndarray) -> np.ndarray:
        squared = squared_distances(
            queries.take(rows, axis=0), points.take(found, axis=0)
        )
        squared[np.isnan(points[found, required_axes[rows]])] = np.inf
        return squared

    def search_batch(
        point_indices: np.ndarray, query_indices: np.ndarray, is_first: bool
    ) -> None:
        bounds = (
            query_terms.take(query_indices, axis=0)
            @ point_terms.take(point_indices, axis=0).T
        )
        may_improve = bounds < knn_distances[query_indices, -1:]
        if is_first and len(point_indices) > k:
            # Any k points give an upper bound on the k-th distance. Use those with the smallest lower bounds.
            seeds = point_indices[np.argpartition(bounds, k - 1)[:, :k]]
            may_improve &= (
                bounds
                <= compute_distances(np.repeat(query_indices, k), seeds.ravel())
                .reshape(-1, k)
                .max(1)[:, None]
            )
        query_pos, point_pos = np.divmod(
            np.flatnonzero(may_improve), len(point_indices)
        )
        if len(query_pos):
            rows = query_indices[query_pos]
            found = point_indices[point_pos]
            _merge_nearest(
                knn_distances, knn_indices, rows, compute_distances(rows, found), found
            )

    def search_leaf(
        leaf: int, query_indices: np.ndarray, is_first: bool = False
    ) -> None:
        batch_size = max(1, _PAIRS_PER_BATCH // len(leaves[leaf]))
        for start in range(0, len(query_indices), batch_size):
            search_batch(
                leaves[leaf], query_indices[start : start + batch_size], is_first
            )

    # Search one nearby leaf first to give unbounded queries a distance limit for pruning.
    first_leaf = np.full(len(queries), NO_CHILD)
    unbounded = np.flatnonzero(np.isinf(limits))
    first_leaf[unbounded] = tree.promising_leaf(
        queries[unbounded], required_axes[unbounded]
    )
    queries_by_leaf = unbounded[np.argsort(first_leaf[unbounded], kind="stable")]
    leaf_ids, offsets = np.unique(first_leaf[queries_by_leaf], return_index=True)
    for leaf, query_indices in zip(leaf_ids, np.split(queries_by_leaf, offsets[1:])):
        search_leaf(leaf, query_indices, is_first=True)
    for leaf, query_indices in tree.leaves_within(
        queries, required_axes, knn_distances[:, -1]
    ):
        search_leaf(leaf, query_indices[first_leaf[query_indices] != leaf])
    return knn_distances, knn_indices


def _lower_bound_terms(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is a lower bound on ``squared_distances`` for a whole leaf at once.

    They hold the expanded terms of (a - b)², each 0 where a value is missing. The squared terms are scaled down
    slightly to outweigh floating-point rounding error.
    """

    def compute_terms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.nan_to_num(matrix)
        return ~np.isnan(matrix), values, np.square(values) * (1 - 1e-13)

    (has_a, a, a_squared), (has_b, b, b_squared) = compute_terms(
        queries
    ), compute_terms(points)
    min_scale = 1 / np.fmax(has_a.mean(axis=1, keepdims=True), 1e-9)
    return np.hstack([a_squared, a, has_a]) * min_scale, np.hstack(
        [has_b, -2 * b, b_squared]
    )


def _merge_nearest(
    knn_distances: np.ndarray,
    knn_indices: np.ndarray,
    rows: np.ndarray,
    squared: np.ndarray,
    found: np.ndarray,
) -> None:
    """Merge newly ``found`` points into the sorted neighbour lists of the queries in ``rows``, in place."""
    k = knn_distances.shape[1]
    unique_rows = np.unique(rows)
    all_rows = np.append(np.repeat(unique_rows, k), rows)
    all_squared = np.append(knn_distances[unique_rows], squared)
    all_found = np.append(knn_indices[unique_rows], found)
    order = np.lexsort((all_squared, all_rows))
    top_k = order[np.searchsorted(all_rows[order], unique_rows)[:, None] + np.arange(k)]
    knn_distances[unique_rows], knn_indices[unique_rows] = (
        all_squared[top_k],
        all_found[top_k],
    )


def _choose_split(coords_by_axis: np.ndarray) -> tuple[int, float] | None:
    """Return the split axis and threshold, or ``None`` if all points are identical.

    Missing values are separated from non-missing ones first. After that, the widest axis is split at its median.
    """
    partial_nan_counts = (
        np.count_nonzero(np.isnan(coords_by_axis), axis=1) % coords_by_axis.shape[1]
    )
    if partial_nan_counts.any():
        return int(partial_nan_counts.argmax()), -np.inf
    widths = np.fmax(np.ptp(coords_by_axis, axis=1), 0.0)
    if not widths.any():
        return None
    values = np.sort(coords_by_axis[widths.argmax()])
    last_below_max = np.searchsorted(values, values[-1]) - 1
    return int(widths.argmax()), values[min(len(values) // 2, last_below_max)]
