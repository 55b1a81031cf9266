"""Boosting on large training sets, where MLlib's objects for every sample cost too much time and memory.

Losses, cuts, draws and the choice of splits are MLlib's, and so is the resulting model. Only sums are rounded
differently, which may decide between splits that are equally good. The samples stay cached on the executors as
``binned_blocks``. One Spark job per tree level adds up their histograms for all folds together, and only for the
smaller child of each split, since its parent's histogram gives the other's. The tree settings bound what is collected.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from epiloom.models.binning import (
    build_binned_blocks,
    get_binned_dataset,
    create_spark_rng,
)
from epiloom.models.training_set import TrainingSet
from epiloom.runtime import new_work_dir, reserved_memory, map_concurrently
from epiloom.sources.storage import create_df_from_records, write_text

# The samples are read anew after this many trees, which bounds the lineage of their blocks.
_TREES_PER_READ = 31
# A label, a margin and the bags, besides a byte per feature. Two trees' blocks are cached for a moment.
_BYTES_PER_SAMPLE = 20
# If the tasks' sums are larger than this together, they are added up in a shuffle before they are collected.
_MAX_COLLECTED_BYTES = 64_000_000
# A split is tested on all samples at once if nodes fit in a byte, and there are enough samples to pay for the calls.
_MAX_BYTE_NODES = 256
_SAMPLES_PER_NODE = 100
# The samples whose residuals stay in the processor's cache while all their features are counted.
_SAMPLES_AT_ONCE = 16_384

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """``moments`` are the number, sum and sum of squares of the residuals. The right child follows the ``left``."""

    moments: np.ndarray
    feature: int = 0
    last_left_bin: int = 255
    left: int | None = None
    gain: float = -1.0

    @property
    def value(self) -> float:
        return float(self.moments[1] / max(self.moments[0], 1))


def boost_on_histograms(
    training: TrainingSet,
    estimator: GBTClassifier | GBTRegressor,
    without_folds: Sequence[int | None],
    with_evidence: bool,
) -> list[tuple[GBTClassificationModel | GBTRegressionModel, np.ndarray | None]]:
    """For each fold to leave out, the estimator's model and, if asked for, the evidence in its leaves.

    An estimator with a validation column ends each fit by the loss on its fold. Every fit must have samples.
    """
    spark = training.spark
    seed = estimator.getSeed()
    width = len(training.features)
    classifies = isinstance(estimator, GBTClassifier)
    validates = estimator.isSet("validationIndicatorCol")
    cuts = [get_binned_dataset(training, seed).cuts[fold] for fold in without_folds]
    shape = width, 2 + max(len(cut) for own in cuts for cut in own)
    forests = [[] for _ in cuts]
    steps = [[] for _ in cuts]
    losses = dict.fromkeys(range(len(cuts)), math.inf)
    kept = []
    samples = sum(training.size(None if validates else fold) for fold in without_folds)

    def add_tree(number: int) -> None:
        if number % _TREES_PER_READ == 0:
            trees = range(number, min(number + _TREES_PER_READ, estimator.getMaxIter()))
            read = build_binned_blocks(
                training,
                without_folds,
                trees,
                estimator.getSubsamplingRate(),
                seed,
                validates,
            )
            blocks = read.map(lambda block: (*block, np.zeros(len(block[2]))))
            blocks = blocks.map(partial(_advance, [own[:] for own in steps]))
        else:
            blocks = kept[-1].map(
                partial(_advance, [own[number - 1 :] for own in steps])
            )
        # Every level reads the blocks, and a serialised cache would be decompressed each time.
        kept.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        grown = _grow_trees(spark, blocks, estimator, number, list(losses), shape)
        while len(kept) > 1:
            kept.pop(0).unpersist()
        new = {
            fit: _tree_to_arrays(nodes, estimator.getStepSize() if number else 1.0)
            for fit, nodes in grown.items()
        }
        if validates:
            for fit, (total, count) in _sum_by_fit(
                blocks, partial(_held_out_loss, classifies), new, 0
            ).items():
                if losses.pop(
                    fit
                ) - total / count >= estimator.getValidationTol() * max(
                    total / count, 0.01
                ):
                    losses[fit] = total / count
        for fit in losses:
            forests[fit].append(grown[fit])
            steps[fit].append(new[fit])

    with reserved_memory(spark, 2 * samples * (_BYTES_PER_SAMPLE + width)):
        try:
            for number in range(estimator.getMaxIter()):
                add_tree(number)
                if not losses:
                    break
            evidence = repeat(None)
            if with_evidence:
                final = kept[-1].map(partial(_advance, [own[number:] for own in steps]))
                asked = {
                    fit: list(zip(steps[fit], map(_leaves_in_order, own)))
                    for fit, own in enumerate(forests)
                }
                size = sum(len(nodes) for own in forests for nodes in own)
                evidence = map(
                    _sum_by_fit(final, partial(_evidence, classifies), asked, size).get,
                    asked,
                )
        finally:
            for blocks in kept:
                blocks.unpersist()
    models = map_concurrently(
        spark,
        lambda fitted: _to_mllib_model(spark, estimator, *fitted),
        zip(forests, cuts),
    )
    return list(zip(models, evidence))


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    estimator: GBTClassifier | GBTRegressor,
    number: int,
    fits: Sequence[int],
    shape: tuple[int, int],
) -> dict[int, list[_Node]]:
    """The next tree of each fit. A family is a node to count, its sibling, and the histogram of their parent."""
    count = partial(_histograms, isinstance(estimator, GBTClassifier), number, shape[1])
    trees = {fit: [] for fit in fits}
    families = {fit: [(0, None, None)] for fit in fits}
    subsets, used = [], dict.fromkeys(fits, 0)
    draws = _sample_feature_subsets(
        spark,
        estimator.getSeed() + number,
        shape[0],
        float(estimator.getFeatureSubsetStrategy()),
    )
    for _ in range(estimator.getMaxDepth()):
        asked = {
            fit: (_tree_to_arrays(trees[fit]), [family[0] for family in own])
            for fit, own in families.items()
            if own
        }
        if not asked:
            break
        size = 3 * math.prod(shape) * sum(map(len, families.values()))
        for fit, counted in _sum_by_fit(blocks, count, asked, size).items():
            nodes, level = trees[fit], []
            for (node, sibling, parent), histogram in zip(
                families[fit], np.moveaxis(counted, 2, 0)
            ):
                if parent is None:
                    nodes.append(_Node(histogram[:, 0].sum(axis=1)))
                    level.append((node, histogram))
                else:
                    rest = (parent - histogram) * (parent[0] > histogram[0])
                    level += sorted({node: histogram, sibling: rest}.items())
            families[fit] = []
            for node, histogram in reversed(level):
                if abs(_variance(nodes[node].moments)) < np.finfo(float).eps:
                    continue
                if used[fit] == len(subsets):
                    subsets.append(next(draws))
                used[fit] += 1
                if _try_split_node(
                    nodes,
                    nodes[node],
                    histogram,
                    subsets[used[fit] - 1],
                    estimator.getMinInstancesPerNode(),
                ):
                    by_size = sorted(
                        (len(nodes) - 2, len(nodes) - 1),
                        key=lambda child: nodes[child].moments[0],
                    )
                    families[fit].append((*by_size, histogram))
    return trees


def _sample_feature_subsets(
    spark: SparkSession, seed: int, width: int, share: float
) -> Iterator[list[int]]:
    """The features that one split after another may choose from, by reservoir sampling."""
    size = math.ceil(share * width)
    seeds = getattr(spark._jvm, "java.util.Random")(seed)
    random = create_spark_rng(spark, seed)
    while True:
        chosen = list(range(size))
        random.setSeed(seeds.nextLong())
        for feature in range(size, width):
            if (place := int(random.nextDouble() * (feature + 1))) < size:
                chosen[place] = feature
        yield chosen


def _try_split_node(
    nodes: list[_Node],
    node: _Node,
    histogram: np.ndarray,
    features: list[int],
    least_samples: int,
) -> bool:
    """Give a node the two children that lower its variance most, if any do."""
    left = histogram[:, features].cumsum(axis=2)
    right = left[:, :, -1:] - left
    gains = (
        _variance(node.moments)
        - (left[0] * _variance(left) + right[0] * _variance(right)) / node.moments[0]
    )
    gains[np.minimum(left[0], right[0]) < least_samples] = 0
    place, last = np.unravel_index(gains.argmax(), gains.shape)
    if gains[place, last] <= 0:
        return False
    node.feature, node.last_left_bin, node.left, node.gain = (
        features[place],
        last,
        len(nodes),
        gains[place, last],
    )
    nodes += [_Node(left[:, place, last].copy()), _Node(right[:, place, last].copy())]
    return True


def _variance(moments: np.ndarray) -> np.ndarray:
    count = np.maximum(moments[0], 1)
    return (moments[2] - moments[1] ** 2 / count) / count


def _sum_by_fit(
    blocks: RDD, measure: Callable, asked: dict, size: int
) -> dict[int, np.ndarray]:
    """Add up ``measure(asked[fit], block)`` over each fit's blocks. All fits' sums have about ``size`` numbers."""

    def of_partition(place: int, own: Iterator[tuple]) -> Iterator[tuple]:
        sums = {}
        for fit, *block in own:
            if fit in asked:
                sums[fit] = measure(asked[fit], *block) + sums.get(fit, 0)
        return ((fit, (place, total)) for fit, total in sums.items())

    def in_order(parts: Sequence[tuple]) -> np.ndarray:
        return sum(total for _, total in sorted(parts))

    parts = blocks.mapPartitionsWithIndex(of_partition)
    if 8 * size * blocks.getNumPartitions() <= _MAX_COLLECTED_BYTES:
        collected = parts.collect()
        return {
            fit: in_order([part for owner, part in collected if owner == fit])
            for fit in asked
        }

    def into_slices(part: tuple) -> list[tuple]:
        fit, (place, total) = part
        return [
            ((fit, index), (place, piece))
            for index, piece in enumerate(np.array_split(total, slices, axis=-1))
        ]

    slices = blocks.getNumPartitions()
    sums = (
        parts.flatMap(into_slices).groupByKey(slices).mapValues(in_order).collectAsMap()
    )
    return {
        fit: np.concatenate([sums[fit, index] for index in range(slices)], axis=-1)
        for fit in asked
    }


def _tree_to_arrays(nodes: Sequence[_Node], weight: float = 1.0) -> tuple:
    """A tree as its depth and arrays by node, of which the last has the weighted values. A leaf leads to itself."""
    depths = [0] * max(len(nodes), 1)
    for place, node in enumerate(nodes):
        if node.left:
            depths[node.left] = depths[node.left + 1] = depths[place] + 1
    return (
        max(depths),
        np.array([node.feature for node in nodes], np.intp),
        np.array([node.last_left_bin for node in nodes], np.uint8),
        np.array([node.left or place for place, node in enumerate(nodes)], np.intp),
        np.array([node.value * weight for node in nodes]),
    )


def predict_leaf_indices(step: tuple, bins: np.ndarray) -> np.ndarray:
    """The leaf of a tree, given as by ``_as_step``, to which each column of ``bins`` goes.

    In a small tree, testing whole rows of ``bins`` at every split is quicker than looking up each sample's own path.
    """
    depth, features, last_left_bins, lefts, _ = step
    count = bins.shape[1]
    if depth and len(lefts) <= min(_MAX_BYTE_NODES, count // _SAMPLES_PER_NODE):
        return _predict_subtree_leaves(
            0, features.tolist(), last_left_bins, lefts.tolist(), bins
        )
    nodes = np.zeros(count, np.intp)
    starts = features * count
    samples = np.arange(count)
    for _ in range(depth):
        nodes = lefts.take(nodes) + (
            bins.take(starts.take(nodes) + samples) > last_left_bins.take(nodes)
        )
    return nodes


def _predict_subtree_leaves(
    node: int, features: list[int], cuts: np.ndarray, lefts: list[int], bins: np.ndarray
) -> np.ndarray:
    if lefts[node] == node:
        return np.uint8(node)
    left, right = (
        _predict_subtree_leaves(lefts[node] + side, features, cuts, lefts, bins)
        for side in (0, 1)
    )
    leaves = (bins[features[node]] > cuts[node]).view(np.uint8)
    leaves *= left ^ right
    leaves ^= left
    return leaves


def _advance(steps: Sequence[Sequence[tuple]], block: tuple) -> tuple:
    fit, bins, labels, bags, margins = block
    for step in steps[fit]:
        margins = margins + step[-1].take(predict_leaf_indices(step, bins))
    return fit, bins, labels, bags, margins


def _histograms(
    classifies: bool,
    tree: int,
    bin_count: int,
    asked: tuple,
    bins,
    labels,
    bags,
    margins,
) -> np.ndarray:
    """The moments of the residuals by feature, node and bin. The first tree learns the labels themselves."""
    step, nodes = asked
    first_slots = np.full(len(step[-1]) or 1, -1)
    first_slots[nodes] = np.arange(len(nodes)) * bin_count
    counted = bags & (1 << tree % _TREES_PER_READ) != 0
    reached = predict_leaf_indices(step, bins)
    samples = np.flatnonzero(counted & (first_slots >= 0).take(reached))
    starts = first_slots.take(reached.take(samples))
    residuals = labels.take(samples)
    margins = margins.take(samples)
    if tree:
        residuals = (
            4 * residuals / (1 + np.exp(2 * residuals * margins))
            if classifies
            else 2 * (residuals - margins)
        )
    # As the two parts of a complex number, a residual and its square are added up in one pass.
    terms = np.column_stack([residuals, residuals**2]).view(complex).ravel()
    size = len(nodes) * bin_count
    counts = np.zeros((len(bins), size), np.intp)
    sums = np.zeros((len(bins), size), complex)
    for first in range(0, len(samples), _SAMPLES_AT_ONCE):
        run = slice(first, first + _SAMPLES_AT_ONCE)
        for own, own_counts, own_sums in zip(bins, counts, sums):
            slots = starts[run] + own.take(samples[run], mode="clip")
            np.add.at(own_counts, slots, 1)
            np.add.at(own_sums, slots, terms[run])
    return np.stack([counts, sums.real, sums.imag]).reshape(
        3, len(bins), len(nodes), bin_count
    )


def _held_out_loss(
    classifies: bool, step: tuple, bins, labels, bags, margins
) -> np.ndarray:
    samples = np.flatnonzero(bags < 0)
    labels = labels[samples]
    margins = margins[samples] + step[-1].take(
        predict_leaf_indices(step, bins)[samples]
    )
    losses = (
        2 * np.logaddexp(0, -2 * labels * margins)
        if classifies
        else (labels - margins) ** 2
    )
    return np.array([losses.sum(), len(samples)])


def _evidence(
    classifies: bool, trees: Sequence[tuple], bins, labels, bags, margins
) -> np.ndarray:
    samples = np.flatnonzero(bags >= 0)
    curvature = (
        0.25 / np.cosh(margins[samples]) ** 2 if classifies else np.ones(len(samples))
    )
    learnt = bins.take(samples, axis=1)
    sums = [
        np.bincount(predict_leaf_indices(step, learnt), curvature, len(step[-1]))[
            leaves
        ]
        for step, leaves in trees
    ]
    return np.concatenate(sums)


def _leaves_in_order(nodes: Sequence[_Node], top: int = 0) -> list[int]:
    left = nodes[top].left
    return (
        [*_leaves_in_order(nodes, left), *_leaves_in_order(nodes, left + 1)]
        if left
        else [top]
    )


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | GBTRegressor,
    forest: Sequence[Sequence[_Node]],
    cuts: Sequence[np.ndarray],
) -> GBTClassificationModel | GBTRegressionModel:
    """MLlib takes trees from elsewhere only as a saved model."""

    def described(kind: str, parameters: dict, **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{kind}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        settings = {
            "paramMap": parameters | {"impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps({**origin, "timestamp": 0, **settings, **sizes})

    def node_data(place: int, node: _Node) -> dict:
        threshold = [cuts[node.feature][node.last_left_bin]] if node.left else []
        return {
            "id": place,
            "prediction": node.value,
            "impurity": _variance(node.moments),
            "impurityStats": node.moments.tolist(),
            "rawCount": int(node.moments[0]),
            "gain": node.gain,
            "leftChild": node.left or -1,
            "rightChild": node.left + 1 if node.left else -1,
            "split": {
                "featureIndex": node.feature if node.left else -1,
                "leftCategoriesOrThreshold": np.array(threshold, float),
                "numCategories": -1,
            },
        }

    folder = new_work_dir(spark, "trees")
    of_tree = described("regression.DecisionTreeRegressionModel", {})
    weights = [1.0, *repeat(estimator.getStepSize(), len(forest) - 1)]
    trees = [
        {"treeID": tree, "metadata": of_tree, "weights": weight}
        for tree, weight in enumerate(weights)
    ]
    nodes = [
        {"treeID": tree, "nodeData": node_data(*at)}
        for tree, own in enumerate(forest)
        for at in enumerate(own)
    ]
    create_df_from_records(
        spark, trees, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    create_df_from_records(spark, nodes, _NODE_SCHEMA).write.parquet(f"{folder}/data")
    kind = (
        GBTClassificationModel
        if isinstance(estimator, GBTClassifier)
        else GBTRegressionModel
    )
    name = f"{kind.__module__.rpartition('.')[2]}.{kind.__name__}"
    parameters = {
        key.name: value
        for key, value in estimator.extractParamMap().items()
        if estimator.isSet(key)
    }
    sizes = {"numFeatures": len(cuts), "numTrees": len(forest)}
    write_text(
        spark, f"{folder}/metadata/part-00000", described(name, parameters, **sizes)
    )
    return kind.read().session(spark).load(folder)
