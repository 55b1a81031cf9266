"""Tests for per-level tree histograms and the sample routing they depend on."""

import numpy as np
import pytest

from epiloom.models import histogram_trees
from epiloom.models.histogram_trees import predict_leaf_indices


def make_full_tree(rng, depth, num_features):
    num_splits = 2**depth - 1
    features = np.append(
        rng.integers(0, num_features, num_splits), np.zeros(num_splits + 1, int)
    )
    thresholds = np.append(
        rng.integers(0, 63, num_splits), np.full(num_splits + 1, 255)
    ).astype(np.uint8)
    left_children = np.append(
        2 * np.arange(num_splits) + 1, np.arange(num_splits, 2 * num_splits + 1)
    )
    return (
        depth,
        features,
        thresholds,
        left_children,
        rng.normal(size=len(left_children)),
    )


def traverse_tree(tree, sample):
    depth, features, thresholds, left_children, _ = tree
    node = 0
    for _ in range(depth):
        node = left_children[node] + (sample[features[node]] > thresholds[node])
    return node


@pytest.mark.parametrize(("depth", "node_bytes"), [(0, 8), (1, 1), (7, 1), (8, 8)])
def test_leaf_indices_match_reference_and_use_one_byte_for_small_trees(
    depth, node_bytes
):
    rng = np.random.default_rng(depth)
    tree = make_full_tree(rng, depth, 5)
    bins = rng.integers(0, 64, (5, 26_000)).astype(np.uint8)
    leaf_indices = predict_leaf_indices(tree, bins)
    assert leaf_indices.itemsize == node_bytes
    assert leaf_indices.tolist() == [traverse_tree(tree, sample) for sample in bins.T]


def test_batched_histograms_match_naive_sums(monkeypatch):
    monkeypatch.setattr(histogram_trees, "_SAMPLES_AT_ONCE", 64)
    rng = np.random.default_rng(1)
    tree = make_full_tree(rng, 2, 3)
    bins = rng.integers(0, 64, (3, 1000)).astype(np.uint8)
    labels = rng.normal(size=1000)
    bags = rng.integers(0, 2, 1000, np.int32)
    nodes = [6, 3]
    expected = np.zeros((3, 3, 2, 65))
    for sample, label in zip(bins.T[bags == 1], labels[bags == 1]):
        if (node := traverse_tree(tree, sample)) in nodes:
            expected[:, range(3), nodes.index(node), sample] += [
                [1],
                [label],
                [label * label],
            ]
    actual = histogram_trees._histograms(
        False, 0, 65, (tree, nodes), bins, labels, bags, np.zeros(1000)
    )
    np.testing.assert_array_equal(actual, expected)
