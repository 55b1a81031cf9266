"""Gradient-boosted trees from MLlib, fitted on a whole training set or once per fold."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expm1,
    from_json,
    greatest,
    lit,
    posexplode,
    shiftright,
    try_divide,
    when,
    zip_with,
)

from epiloom.domain import SEED
from epiloom.models.batch_scoring import predict_batch_margins, trees_to_arrays
from epiloom.models.binning import MAX_BINS, learns_from
from epiloom.models.design import CLASSIFICATION, feature_array, feature_vector
from epiloom.models.histogram_trees import boost_on_histograms
from epiloom.models.training_set import LARGE_SET_SAMPLES, VECTOR_COL, TrainingSet
from epiloom.operators.calibration import Sigmoid
from epiloom.runtime import reserved_memory, map_concurrently

# MLlib's classifier outputs half the log-odds.
UNCALIBRATED_SIGMOID = Sigmoid(slope=2.0, intercept=0.0)

# Number of trees between MLlib checkpoints, which truncate the lineage using the session's checkpoint directory.
_TREES_PER_CHECKPOINT = 25
# During boosting, MLlib caches each sample's label, weight and latest errors, plus one bin index per feature.
_CACHED_BYTES_PER_SAMPLE = 240
_CACHED_BYTES_PER_FEATURE = 4
# MLlib output column with a row's leaf index in each tree, numbered from left to right.
_LEAVES_COL = "_leaves"


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. The defaults define the ensemble's fixed model; depth 6 gives about 63 leaves.

    ``subsample`` is the fraction of samples used per tree, ``colsample`` the fraction of features
    considered per split, and ``min_child_weight`` the minimum number of samples in a leaf. ``reg_alpha``
    and ``reg_lambda`` are the L1 and L2 penalties applied by ``regularise_leaves``.
    """

    n_estimators: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: int = 20
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0


@dataclass(frozen=True)
class Booster:
    """A fitted tree ensemble and its feature list. With no training data, ``trees`` is None and the margin is 0.

    A classifier's ``sigmoid`` converts the margin to a probability. A regressor's margin is a mean in log space, which
    underestimates the mean when back-transformed; ``scale`` corrects this bias. Trees cannot extrapolate, so a
    regressor with a ``level`` feature uses it as an offset and learns only the residual, which lets it generalise
    to cities larger than any in the training data.
    ``saved_in`` is the directory the trees were loaded from, if any. ``leaf_values``, if set, overrides each
    tree's leaf contributions to the margin, from left to right. ``in_batches`` enables batch scoring for boosters
    trained on large datasets; see ``models.batch_scoring``.
    """

    task: str
    features: Sequence[str]
    trees: GBTClassificationModel | GBTRegressionModel | None
    sigmoid: Sigmoid = UNCALIBRATED_SIGMOID
    scale: float = 1.0
    level: str | None = None
    saved_in: str | None = None
    leaf_values: Sequence[Sequence[float]] | None = None
    in_batches: bool = False

    @property
    def tree_count(self) -> int:
        """The number of trees, which is less than ``n_estimators`` if training stopped early."""
        return 0 if self.trees is None else self.trees.getNumTrees

    def add_margin(self, rows: DataFrame, name: str = "margin") -> DataFrame:
        """Add a margin column: the weighted sum of the tree outputs, plus the ``level`` offset if set."""
        return add_margins(rows, {name: self})

    def score(self, margin: Column) -> Column:
        """Convert a margin to an outbreak probability or, for regression, to the expected value of the target."""
        if self.task == CLASSIFICATION:
            return self.sigmoid(margin)
        return greatest(expm1(margin), lit(0.0)) * self.scale

    def add_score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add a column with the ``score`` computed from each row's margin."""
        return self.add_margin(rows, name).withColumn(name, self.score(col(name)))


def add_margins(
    rows: DataFrame, boosters: Mapping[str, Booster], selected_idx: Column | None = None
) -> DataFrame:
    """Add one named margin column per booster. They must have the same features, as they share one vector or batch.

    ``selected_idx``, if given, is the index of the only booster needed for each row; the other margins are undefined.
    """
    has_vector = VECTOR_COL in rows.columns
    features = next(iter(boosters.values())).features
    scored_df = (
        rows if has_vector else rows.withColumn(VECTOR_COL, feature_vector(features))
    )
    batch_boosters = {
        idx: booster
        for idx, booster in enumerate(boosters.values())
        if booster.in_batches
    }
    if batch_boosters:
        forests = {
            idx: trees_to_arrays(booster.trees, booster.leaf_values)
            for idx, booster in batch_boosters.items()
        }
        scored_df = scored_df.withColumn(
            "_margins", predict_batch_margins(forests, features, selected_idx)
        )
    for idx, (name, booster) in enumerate(boosters.items()):
        if booster.trees is None:
            scored_df = scored_df.withColumn(name, lit(0.0))
            continue
        if booster.in_batches:
            margin = col("_margins")[idx]
        else:
            scored_df = booster.trees.transform(scored_df)
            margin = (
                vector_to_array(col("_raw"))[1]
                if booster.task == CLASSIFICATION
                else col("_prediction")
            )
            margin = (
                margin
                if booster.leaf_values is None
                else _sum_leaf_values(booster.leaf_values)
            )
        margin = margin + feature_array([booster.level])[0] if booster.level else margin
        scored_df = scored_df.withColumn(name, margin).drop(
            "_raw", "_prediction", _LEAVES_COL
        )
    return (
        scored_df.drop("_margins")
        if has_vector
        else scored_df.drop("_margins", VECTOR_COL)
    )


def _sum_leaf_values(leaf_values: Sequence[Sequence[float]]) -> Column:
    lookup = from_json(lit(json.dumps(leaf_values)), "array<array<double>>")
    outputs = zip_with(
        vector_to_array(col(_LEAVES_COL)),
        lookup,
        lambda leaf, values: values[leaf.cast("int")],
    )
    return aggregate(outputs, lit(0.0), lambda total, value: total + value)


def fit_booster(
    training_set: TrainingSet,
    settings: TreeSettings,
    without_fold: int | None = None,
    seed: int = SEED,
    min_gain: float | None = None,
) -> Booster:
    """Fit a booster on the training set, optionally holding out one fold.

    ``min_gain`` enables early stopping: boosting ends before the first tree that reduces the loss on the held-out fold
    by less than that fraction. That fold must not be empty. Regression targets are log-transformed so that large cities
    do not dominate the splits, and predictions are rescaled so that their total matches that of the training labels.
    Fits from multiple threads run concurrently only while their samples fit in executor memory.
    """
    if training_set.size(without_fold) == 0:
        return Booster(training_set.task, training_set.features, None)
    if training_set.size() >= LARGE_SET_SAMPLES:
        return _fit_on_histograms(
            training_set, settings, [without_fold], seed, min_gain
        )[0]
    input_df = train_df = training_set.rows.filter(learns_from(without_fold))
    if min_gain is not None:
        input_df = training_set.rows.withColumn(
            "_held_out", col("fold") == without_fold
        )
    n_samples = training_set.size(without_fold if min_gain is None else None)
    sample_bytes = _CACHED_BYTES_PER_SAMPLE + _CACHED_BYTES_PER_FEATURE * len(
        training_set.features
    )
    with reserved_memory(training_set.spark, n_samples * sample_bytes):
        trees = _build_estimator(training_set, settings, seed, min_gain).fit(
            input_df.withColumn("label", training_set.learnt_label)
        )
    return _rescale_if_regressor(
        regularise_leaves(_build_booster(training_set, trees), train_df, settings),
        train_df,
    )


def _fit_on_histograms(
    training_set: TrainingSet,
    settings: TreeSettings,
    without_folds: Sequence[int | None],
    seed: int = SEED,
    min_gain: float | None = None,
) -> list[Booster]:
    def to_booster(fit_result: tuple) -> Booster:
        trees, leaf_hessians = fit_result
        booster = replace(_build_booster(training_set, trees), in_batches=True)
        return (
            booster
            if leaf_hessians is None
            else _shrink_leaves(booster, leaf_hessians, settings)
        )

    estimator = _build_estimator(training_set, settings, seed, min_gain)
    regularised = settings.reg_alpha or settings.reg_lambda
    boosters = list(
        map(
            to_booster,
            boost_on_histograms(
                training_set, estimator, without_folds, bool(regularised)
            ),
        )
    )
    return (
        boosters
        if training_set.task == CLASSIFICATION
        else _rescale_regressors(training_set, boosters, without_folds)
    )


def _rescale_regressors(
    training_set: TrainingSet,
    regressors: Sequence[Booster],
    without_folds: Sequence[int | None],
) -> list[Booster]:
    """Set each regressor's scale from its training folds, as in ``compute_scale_factor``, using one shared pass."""
    regressors_by_col = {
        f"_fit_{fit_idx}": regressor for fit_idx, regressor in enumerate(regressors)
    }
    ratios = []
    for (margin_col, regressor), is_train in zip(
        regressors_by_col.items(), map(learns_from, without_folds)
    ):
        actual, predicted = (
            F.sum(when(is_train, value))
            for value in (col("label"), regressor.score(col(margin_col)))
        )
        ratios.append(try_divide(actual, predicted))
    scales = add_margins(training_set.rows, regressors_by_col).agg(*ratios).first()
    return [
        replace(regressor, scale=scale or 1.0)
        for regressor, scale in zip(regressors, scales)
    ]


def _build_estimator(
    training_set: TrainingSet, settings: TreeSettings, seed: int, min_gain: float | None
) -> GBTClassifier | GBTRegressor:
    parameters = {
        "featuresCol": VECTOR_COL,
        "maxIter": settings.n_estimators,
        "maxDepth": settings.max_depth,
        "maxBins": MAX_BINS,
        "stepSize": settings.learning_rate,
        "subsamplingRate": settings.subsample,
        "featureSubsetStrategy": f"{settings.colsample:.4f}",
        "minInstancesPerNode": settings.min_child_weight,
        "checkpointInterval": _TREES_PER_CHECKPOINT,
        "seed": seed,
    }
    if min_gain is not None:
        parameters |= {"validationIndicatorCol": "_held_out", "validationTol": min_gain}
    if training_set.task == CLASSIFICATION:
        return (
            GBTClassifier(predictionCol="", **parameters)
            .setRawPredictionCol("_raw")
            .setProbabilityCol("")
        )
    return GBTRegressor(predictionCol="_prediction", **parameters)


def _build_booster(
    training_set: TrainingSet, trees: GBTClassificationModel | GBTRegressionModel
) -> Booster:
    level = None if training_set.task == CLASSIFICATION else training_set.level
    return Booster(training_set.task, training_set.features, trees, level=level)


def _rescale_if_regressor(booster: Booster, rows: DataFrame) -> Booster:
    return (
        booster
        if booster.task == CLASSIFICATION
        else replace(booster, scale=compute_scale_factor(booster.add_score(rows)))
    )


def regularise_leaves(
    booster: Booster, rows: DataFrame, settings: TreeSettings
) -> Booster:
    """Refit a booster's leaf values with elastic net regularisation, in one pass over its training ``rows``.

    The loss around a leaf's fitted value ``v`` is approximated as ``H (w - v)^2 / 2``, where the Hessian ``H`` is the
    leaf's row count for a regressor and its sum of ``p (1 - p)`` for a classifier. With the penalty
    ``reg_alpha |w| + reg_lambda w^2 / 2``, the optimal ``w`` is ``H v`` soft-thresholded by ``reg_alpha`` and divided
    by ``H + reg_lambda``. Leaves with a small Hessian therefore shrink most, possibly to zero. Values are on the
    log-odds or log scale, before the learning rate is applied. The splits are unchanged.
    """
    if not settings.reg_alpha and not settings.reg_lambda:
        return booster
    trees = booster.trees.copy().setLeafCol(_LEAVES_COL)
    hessian = lit(1.0)
    if booster.task == CLASSIFICATION:
        probability = UNCALIBRATED_SIGMOID(vector_to_array(col("_raw"))[1])
        hessian = probability * (1 - probability)
    sums = sum_leaf_hessians(trees.transform(rows), hessian).toArrow()
    leaf_values = extract_leaf_values(trees)
    offsets = np.cumsum([0, *map(len, leaf_values)])
    leaf_hessians = np.zeros(offsets[-1])
    leaf_hessians[offsets[sums["tree"].to_numpy()] + sums["leaf"].to_numpy()] = sums[
        "evidence"
    ].to_numpy()
    return _shrink_leaves(booster, leaf_hessians, settings)


def _shrink_leaves(
    booster: Booster, leaf_hessians: np.ndarray, settings: TreeSettings
) -> Booster:
    trees = booster.trees.copy().setLeafCol(_LEAVES_COL)
    leaf_values = extract_leaf_values(booster.trees)
    offsets = np.cumsum([0, *map(len, leaf_values)])
    margin_scale = UNCALIBRATED_SIGMOID.slope if booster.task == CLASSIFICATION else 1.0
    neg_gradients = leaf_hessians * np.concatenate(leaf_values) * margin_scale
    thresholded = np.sign(neg_gradients) * np.maximum(
        np.abs(neg_gradients) - settings.reg_alpha, 0
    )
    shrunk = (
        thresholded
        / np.where(thresholded == 0, 1, leaf_hessians + settings.reg_lambda)
        / margin_scale
    )
    weighted = [
        (values * weight).tolist()
        for values, weight in zip(np.split(shrunk, offsets[1:-1]), trees.treeWeights)
    ]
    return replace(booster, trees=trees, leaf_values=weighted)


def sum_leaf_hessians(leaf_indices_df: DataFrame, hessian: Column) -> DataFrame:
    """Sum ``hessian`` by ``tree`` and ``leaf``. The tree settings bound the number of output rows.

    Each Hessian is rounded once to 15 decimal places and summed as two integers (high and low bits). Integer sums are
    order-independent, so the result is deterministic, and are much cheaper than decimal arithmetic per row and tree.
    """
    fixed_point = (
        hessian.cast("decimal(18, 15)") * lit(10**15).cast("decimal(16, 0)")
    ).cast("long")
    high_sum = F.sum(shiftright("units", 25))
    low_sum = F.sum(col("units").bitwiseAND(2**25 - 1))
    total = concat(
        (high_sum.cast("decimal(19, 0)") * 2**25 + low_sum).cast("string"), lit("e-15")
    )
    return (
        leaf_indices_df.select(
            fixed_point.alias("units"),
            vector_to_array(col(_LEAVES_COL)).cast("array<int>").alias("leaves"),
        )
        .select("units", posexplode("leaves").alias("tree", "leaf"))
        .groupBy("tree", "leaf")
        .agg(total.cast("double").alias("evidence"))
    )


def extract_leaf_values(
    trees: GBTClassificationModel | GBTRegressionModel,
) -> list[np.ndarray]:
    """Parse each tree's unweighted leaf values, left to right, from ``toDebugString``, which lists them in full."""
    tree_dumps = re.split(r"^ *Tree .*$", trees.toDebugString, flags=re.MULTILINE)[1:]
    return [np.array(re.findall(r"Predict: (\S+)", tree), float) for tree in tree_dumps]


def compute_scale_factor(scored_df: DataFrame) -> float:
    """Return the factor that scales the predicted total in ``score`` to the actual total in ``label``."""
    return scored_df.agg(try_divide(F.sum("label"), F.sum("score"))).first()[0] or 1.0


def fit_per_fold(training_set: TrainingSet, settings: TreeSettings) -> list[Booster]:
    """Fit one booster per fold concurrently, each trained only on the other folds."""
    if training_set.size() >= LARGE_SET_SAMPLES and all(
        map(training_set.size, training_set.folds)
    ):
        return _fit_on_histograms(training_set, settings, training_set.folds)
    return map_concurrently(
        training_set.spark,
        lambda fold: fit_booster(training_set, settings, fold),
        training_set.folds,
    )


def add_held_out_scores(
    rows: DataFrame, fold_boosters: Sequence[Booster], output_margin: bool = False
) -> DataFrame:
    """Add an out-of-fold ``score`` column, which holds the raw margin if ``output_margin`` is set.

    The rows are scanned once. Each model has its own conditional branch, so only one is evaluated per row.
    """
    boosters_by_col = {
        f"_fold_{fold}": booster for fold, booster in enumerate(fold_boosters)
    }
    branches = []
    for fold, (margin_col, booster) in enumerate(boosters_by_col.items()):
        branches.append(
            when(
                col("fold") == fold,
                col(margin_col) if output_margin else booster.score(col(margin_col)),
            )
        )
    return (
        add_margins(rows, boosters_by_col, col("fold"))
        .withColumn("score", coalesce(*branches))
        .drop(*boosters_by_col)
    )
