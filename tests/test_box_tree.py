"""Test k-nearest-neighbour search within a single task."""

import numpy as np

from epiloom.primitives import box_tree


def test_knn_search_is_exact_and_limits_distance_computations(monkeypatch):
    rng = np.random.default_rng(3)
    batch_sizes = []
    squared_distances = box_tree.squared_distances
    points = rng.random((150, 3))
    queries = rng.random((4000, 3))
    missing_dims = rng.integers(0, 3, 4000)
    queries[np.arange(4000), missing_dims] = np.nan

    def spy_squared_distances(query_batch, candidates):
        batch_sizes.append(len(query_batch))
        return squared_distances(query_batch, candidates)

    monkeypatch.setattr(box_tree, "squared_distances", spy_squared_distances)
    distances, indices = box_tree.find_nearest_points(
        queries, missing_dims, np.full(4000, np.inf), points, 5
    )
    pairwise_distances = squared_distances(queries[:, None], points)
    np.testing.assert_array_equal(indices, np.argsort(pairwise_distances)[:, :5])
    np.testing.assert_allclose(
        distances, np.sort(pairwise_distances)[:, :5], rtol=1e-12
    )
    assert sum(batch_sizes) < 15 * len(queries)
    assert max(batch_sizes) < 5 * len(queries)
