"""Tests that training on large datasets minimises scans without changing the models or scores."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epiloom.models import binning, histogram_trees, training_set
from epiloom.models.boosting import fit_booster, fit_per_fold
from epiloom.models.design import CLASSIFICATION, REGRESSION
from epiloom.models.training_set import VECTOR_COL
from tests.support import assert_same_rows, get_physical_plan, setting
from tests.test_histogram_trees import (
    TREE_SETTINGS,
    assert_same_model,
    make_training_set,
    force_large_dataset_path,
)


def with_read_counter(training):
    df = training.rows.drop(VECTOR_COL)
    rows_read = training.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return replace(training, rows=df.mapInArrow(count_rows, df.schema)), rows_read


def test_large_training_set_computes_feature_vectors_lazily(spark, monkeypatch):
    small = make_training_set(spark, CLASSIFICATION, 300)
    monkeypatch.setattr(training_set, "LARGE_SET_SAMPLES", 300)
    large = make_training_set(spark, CLASSIFICATION, 300)
    assert VECTOR_COL not in get_physical_plan(large.rows.select("label"))
    assert_same_rows(
        *[
            training.rows.withColumn(VECTOR_COL, col(VECTOR_COL).cast("string"))
            for training in (large, small)
        ]
    )


def test_subsequent_fits_do_not_rescan_training_rows(spark, monkeypatch):
    training = make_training_set(spark, CLASSIFICATION)
    expected = fit_booster(training, TREE_SETTINGS, 1)
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(binning, "_BATCHES_PER_BLOCK", 3)
    instrumented, rows_read = with_read_counter(training)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        fit_booster(
            instrumented, replace(TREE_SETTINGS, n_estimators=1, max_depth=1), 0
        )
        actual = fit_booster(instrumented, TREE_SETTINGS, 1)
    assert rows_read.value == training.size()
    assert_same_model(training, actual, expected)


def test_all_fold_regressors_are_scaled_in_one_pass(spark, monkeypatch):
    training = make_training_set(spark, REGRESSION, 600)
    force_large_dataset_path(monkeypatch)
    instrumented, rows_read = with_read_counter(training)
    regressors = fit_per_fold(instrumented, replace(TREE_SETTINGS, n_estimators=1))
    assert rows_read.value == 2 * training.size()
    for fold, regressor in enumerate(regressors):
        train_scores = regressor.add_score(training.rows.filter(col("fold") != fold))
        assert train_scores.agg(F.sum("score") / F.sum("label")).first()[
            0
        ] == pytest.approx(1, abs=1e-12)


def test_tree_levels_read_samples_from_deserialised_cache(spark, monkeypatch):
    training = make_training_set(spark, CLASSIFICATION, 300)
    storage_levels = []
    force_large_dataset_path(monkeypatch)

    def sum_by_fit_spy(blocks, *args, original_sum_by_fit=histogram_trees._sum_by_fit):
        storage_levels.append(blocks.getStorageLevel())
        return original_sum_by_fit(blocks, *args)

    monkeypatch.setattr(histogram_trees, "_sum_by_fit", sum_by_fit_spy)
    fit_booster(
        training, replace(TREE_SETTINGS, n_estimators=1, reg_alpha=0.0, reg_lambda=0.0)
    )
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
