"""Tests for executor memory reservation across concurrent model fits."""

import threading

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from epiloom import runtime
from epiloom.models.boosting import TreeSettings, fit_per_fold
from epiloom.models.training_set import build_training_set


@pytest.mark.parametrize(("memory", "together"), [(1, 1), (400_000, 2), (10**9, 4)])
def test_fit_concurrency_is_limited_by_available_memory(
    spark, monkeypatch, memory, together
):
    samples = spark.range(1000).withColumns(
        {"x": col("id") / 7, "label": col("id") % 3 % 2}
    )
    training = build_training_set(
        samples, ["x"], fold=col("id") % 4, folds=4, keys=["id"]
    )
    active_fits = []
    active_counts = []
    barrier = threading.Barrier(together)

    def fit_spy(estimator, df, original_fit=GBTClassifier.fit):
        active_fits.append(estimator)
        active_counts.append(len(active_fits))
        barrier.wait(timeout=60)
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    monkeypatch.setattr(runtime, "cache_memory", lambda _: memory)
    boosters = fit_per_fold(training, TreeSettings(n_estimators=1, max_depth=1))
    assert [booster.tree_count for booster in boosters] == [1] * 4
    assert max(active_counts) == together


def test_reserved_memory_is_released_on_exception(spark):
    total_memory = runtime.cache_memory(spark)
    assert total_memory > 0
    with pytest.raises(ZeroDivisionError), runtime.reserved_memory(spark, total_memory):
        raise ZeroDivisionError
    assert not runtime._reservations
