"""Tests for leaf regularisation, resumable hyperparameter search and calibration on stratified folds."""

import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, log1p, posexplode, rand, when
from epiloom.domain import PANEL_KEY
from epiloom.models.boosting import (
    TreeSettings,
    fit_booster,
    sum_leaf_hessians,
    regularise_leaves,
)
from epiloom.models.design import REGRESSION
from epiloom.models.training_set import build_training_set
from epiloom.models.tuning import FULL_BUDGET, TuningBudget
from epiloom.operators.folds import add_stratified_folds
from epiloom.queries import models
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    plain_shuffles,
    get_physical_plan,
    roc_auc,
    run_sql,
    setting,
    make_df,
)

TREE_SETTINGS = TreeSettings(
    n_estimators=3,
    max_depth=4,
    learning_rate=0.3,
    subsample=1.0,
    colsample=1.0,
    min_child_weight=1,
)


@pytest.fixture(scope="module")
def samples(spark):
    """Build 2D samples whose noisy circular decision boundary needs deep trees. The last of four folds has one class."""
    rng = np.random.default_rng(1)
    x, y = rng.uniform(-1, 1, (2, 900))
    labels = (x**2 + y**2 + rng.normal(0, 0.15, 900) < 0.4).astype(int)
    folds = np.where((np.arange(900) < 50) & (labels == 0), 3, np.arange(900) % 3)
    return make_df(
        spark, "x double, y double, label int, fold int", list(zip(x, y, labels, folds))
    )


@pytest.fixture(scope="module")
def training(samples):
    return build_training_set(
        samples, ["x", "y"], fold=col("fold"), folds=4, keys=["x"]
    )


def test_l1_and_l2_penalties_are_sampled_over_five_orders_of_magnitude():
    for name in ("reg_alpha", "reg_lambda"):
        exponents = np.floor(
            np.log10(
                [getattr(settings, name) for settings in FULL_BUDGET.draw_settings()]
            )
        )
        assert Counter(exponents) == dict.fromkeys(range(-4, 1), 10)


def test_regularised_leaf_minimises_elastic_net_loss(samples):
    training_set = build_training_set(
        samples.withColumn("label", exp(2 * col("x"))),
        ["x", "y"],
        REGRESSION,
        keys=["x"],
    )
    booster = fit_booster(
        training_set,
        replace(
            TREE_SETTINGS, n_estimators=1, max_depth=3, reg_alpha=40.0, reg_lambda=9.0
        ),
    )
    leaves_df = booster.trees.transform(training_set.rows).select(
        vector_to_array(col("_leaves"))[0], log1p("label")
    )
    leaves, targets = np.array(leaves_df.collect()).T
    candidates = np.linspace(-1, 3, 8001)
    for leaf, value in enumerate(booster.leaf_values[0]):
        losses = (
            ((targets[leaves == leaf, None] - candidates) ** 2).sum(axis=0) / 2
            + 40 * abs(candidates)
            + 9 * candidates**2 / 2
        )
        assert value == pytest.approx(candidates[losses.argmin()], abs=5e-4)


def test_leaf_hessians_use_exact_decimal_sum_with_one_cast_per_row(spark):
    leaves = array(col("id") % 3, col("id") % 7)
    df = spark.range(20_000).select(leaves.alias("leaves"), rand(1).alias("curvature"))
    exact_sum = F.sum(col("curvature").cast("decimal(18, 15)")).cast("double")
    expected = (
        df.select("curvature", posexplode("leaves"))
        .groupBy("pos", "col")
        .agg(exact_sum)
    )
    hessian_sums = sum_leaf_hessians(
        df.withColumn("_leaves", array_to_vector("leaves")), col("curvature")
    )
    assert (
        "decimal(18,15)" not in get_physical_plan(hessian_sums).partition("Generate")[0]
    )
    assert sorted(hessian_sums.collect()) == sorted(expected.collect())


def test_l1_zeroes_leaves_while_l2_only_shrinks_them(training):
    baseline = fit_booster(training, TREE_SETTINGS)

    def regularise(**penalty):
        return regularise_leaves(
            baseline, training.rows, replace(TREE_SETTINGS, **penalty)
        )

    def predict_margins(booster):
        return booster.add_margin(training.rows).select("x", "margin")

    assert_same_rows(
        predict_margins(weakly_regularised := regularise(reg_lambda=1e-12)),
        predict_margins(baseline),
    )
    base_weights = np.abs(np.concatenate(weakly_regularised.leaf_values))
    l1_weights = np.abs(np.concatenate(regularise(reg_alpha=3.0).leaf_values))
    l2_weights = np.abs(np.concatenate(regularise(reg_lambda=3.0).leaf_values))
    assert (
        (base_weights == 0).sum()
        == (l2_weights == 0).sum()
        < (l1_weights == 0).sum()
        < len(base_weights)
    )
    assert (l1_weights <= base_weights).all() and (
        l2_weights[base_weights > 0] < base_weights[base_weights > 0]
    ).all()


def test_resumable_search_uses_early_stopping_and_meets_auc_threshold(spark, small_dir):
    trials = models.resumable_model_search(
        spark, small_dir, TuningBudget(trials=3, depths=(3, 3)), stop_after=2
    )
    trials = trials.orderBy("trial").collect()
    assert [trial.started_in_run for trial in trials] == [1, 1, 2]
    for trial in trials:
        assert (
            1 <= trial.trees_used < 200 <= trial.n_estimators
            and len(trial.fold_auc) == 5
        )
        assert trial.mean_auc == pytest.approx(
            np.nanmean(np.array(trial.fold_auc, float))
        )
    (best,) = (trial for trial in trials if trial.is_best)
    assert (
        not best.pruned
        and best.mean_auc
        == max(trial.mean_auc for trial in trials if not trial.pruned)
        >= 0.85
    )


def test_stratified_folds_are_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") % 700 == 0, 1).when(col("id") % 9 > 0, 0)
    df = spark.range(7001).withColumn("label", label)
    assignments = add_stratified_folds(df, "label", 3, ["id"]).toArrow()
    counts = Counter(
        zip(assignments["label"].to_pylist(), assignments["fold"].to_pylist())
    )
    assert counts == {
        (1, 0): 4,
        (1, 1): 4,
        (1, 2): 3,
        (0, 0): 2072,
        (0, 1): 2071,
        (0, 2): 2071,
    }
    with plain_shuffles(spark), setting(spark, "spark.sql.shuffle.partitions", "37"):
        shuffled_assignments = add_stratified_folds(
            df.orderBy(rand(1)), "label", 3, ["id"]
        )
        assert_same_rows(shuffled_assignments, assignments)
        assert largest_partition_fraction(shuffled_assignments) < 0.1


def test_each_ensemble_member_is_calibrated_only_on_its_held_out_fold(spark, small_dir):
    result = models.stratified_calibration(
        spark, small_dir, settings=TREE_SETTINGS
    ).toArrow()
    labels_sql = "SELECT ubigeo, epi_week_start, label_t4 AS outbreak_label FROM {{ outbreak_labels }}"
    expected = run_sql(
        small_dir, f"{labels_sql} WHERE disease = 'dengue' AND label_t4 NOT NULL"
    )
    assert_same_rows(result.select([*PANEL_KEY, "outbreak_label"]), expected)
    pdf = result.to_pandas()
    assert (
        np.ptp(
            pdf.groupby(["outbreak_label", "fold"]).size().to_numpy().reshape(2, 3),
            axis=1,
        ).max()
        <= 1
    )
    np.testing.assert_allclose(pdf.probability, np.stack(pdf.calibrated).mean(axis=1))
    for fold, held_out in pdf.groupby("fold"):
        raw = held_out.raw_scores.str[fold]
        calibrated = held_out.calibrated.str[fold]
        label = held_out.outbreak_label
        positives = label.sum()
        negatives = (1 - label).sum()
        residuals = calibrated - np.where(
            label, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        # Cross-entropy is convex, so a zero gradient with respect to both sigmoid parameters implies the minimum.
        assert abs(residuals.mean()) < 1e-9 and abs((residuals * raw).mean()) < 1e-9
        assert roc_auc(raw, label) >= 0.8
