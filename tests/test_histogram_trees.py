"""Tests that histogram-based boosting for large training sets produces the same models as MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import coalesce, col, exp, lit, rand, randn, when

from epiloom.models import binning, boosting, histogram_trees
from epiloom.models.boosting import TreeSettings, add_margins, fit_booster
from epiloom.models.design import CLASSIFICATION
from epiloom.models.training_set import build_training_set

TREE_SETTINGS = TreeSettings(
    3, 3, 0.3, subsample=0.7, colsample=0.6, reg_alpha=0.5, reg_lambda=2.0
)


def make_training_set(spark, task, num_rows=24_000):
    features = {
        "a": randn(1),
        "b": rand(2),
        "few": col("id") % 7,
        "sparse": when(rand(3) < 0.3, randn(4)),
    }
    df = spark.range(num_rows, numPartitions=1).withColumns(
        features | {"constant": lit(1.0)}
    )
    signal = (
        col("a") * col("b") + col("few") / 5 + coalesce("sparse", lit(0.0)) + randn(5)
    )
    df = df.withColumn(
        "label", (signal > 1).cast("int") if task == CLASSIFICATION else exp(signal)
    )
    return build_training_set(
        df, [*features, "constant"], task, col("id") % 2, 2, ["id"], level="b"
    )


def force_large_dataset_path(monkeypatch):
    monkeypatch.setattr(boosting, "LARGE_SET_SAMPLES", 1)
    monkeypatch.setattr(binning, "_SAMPLES_PER_TASK", (10_000, 20_000))
    monkeypatch.setattr(GBTClassifier, "fit", None)
    monkeypatch.setattr(GBTRegressor, "fit", None)


def assert_same_model(training, actual, expected):
    margins = (
        add_margins(training.rows, {"found": actual, "expected": expected})
        .select("found", "expected")
        .toArrow()
    )
    assert actual.tree_count == expected.tree_count
    assert actual.scale == pytest.approx(expected.scale, abs=1e-9)
    np.testing.assert_allclose(margins["found"], margins["expected"], rtol=0, atol=1e-9)


def test_early_stopping_matches_mllib_with_multiple_reads_and_shuffle_aggregation(
    spark, monkeypatch
):
    training = make_training_set(spark, CLASSIFICATION)
    settings = replace(TREE_SETTINGS, n_estimators=20, max_depth=2)
    expected = fit_booster(training, settings, 1, min_gain=0.01)
    assert 2 < expected.tree_count < 20
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(histogram_trees, "_TREES_PER_READ", 2)
    monkeypatch.setattr(histogram_trees, "_MAX_COLLECTED_BYTES", 0)
    assert_same_model(
        training, fit_booster(training, settings, 1, min_gain=0.01), expected
    )


def test_trees_without_splits_match_mllib(spark, monkeypatch):
    training = make_training_set(spark, CLASSIFICATION, 30)
    settings = TreeSettings(2, 3)
    expected = fit_booster(training, settings)
    force_large_dataset_path(monkeypatch)
    assert_same_model(training, fit_booster(training, settings), expected)
