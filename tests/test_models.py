"""Model fitting has no fixed expected output, so models are tested for accuracy on held-out data."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from epiloom.domain import AUDIT_FEATURES, PANEL_KEY
from epiloom.models.boosting import TreeSettings, add_held_out_scores, fit_per_fold
from epiloom.models.design import model_features
from epiloom.models.training_set import build_training_set
from epiloom.models.tuning import FULL_BUDGET, TuningBudget, search_hyperparameters
from epiloom.queries import features, models
from epiloom.sources.tables import read_table
from tests.support import assert_same_rows, roc_auc, run_sql, make_df, week

SHALLOW_TREE_SETTINGS = TreeSettings(n_estimators=2, max_depth=2, min_child_weight=1)
SMALL_TREE_SETTINGS = TreeSettings(
    n_estimators=4, max_depth=4, learning_rate=0.5, subsample=1.0, colsample=1.0
)
SMALL_BUDGET = TuningBudget(trials=2, trees=(3, 5), depths=(4, 5), fixed_trees=2)
TINY_BUDGET = TuningBudget(trials=1, trees=(2, 2), depths=(4, 4), fixed_trees=1)


def load_known_targets(data_dir, target):
    """Return the panel keys and the given dengue target for rows with a valid target and a district boundary."""
    from_clause = "{{ outbreak_labels }} NATURAL JOIN {{ horizon_targets }} SEMI JOIN districts USING (ubigeo)"
    return run_sql(
        data_dir,
        f"""SELECT ubigeo, epi_week_start, {target} AS label FROM {from_clause}
            WHERE disease = 'dengue' AND label BETWEEN 0 AND 50000""",
    )


def test_sampled_hyperparameters_are_unique_deterministic_and_cover_their_ranges():
    candidates = FULL_BUDGET.draw_settings()
    assert len(set(candidates)) == 50 and candidates == FULL_BUDGET.draw_settings()
    assert {settings.max_depth for settings in candidates} == set(range(3, 11))
    assert {settings.min_child_weight for settings in candidates} == set(range(1, 21))
    for settings in candidates:
        assert (
            200 <= settings.n_estimators <= 1500
            and 0.01 <= settings.learning_rate <= 0.3
        )
        assert 0.5 <= settings.subsample <= 1 and 0.5 <= settings.colsample <= 1


def out_of_fold_scores(samples, num_folds):
    training_set = build_training_set(
        samples, ["x"], fold=col("fold"), folds=num_folds, keys=["x"]
    )
    return add_held_out_scores(
        samples, fit_per_fold(training_set, SHALLOW_TREE_SETTINGS)
    )


def test_out_of_fold_scores_do_not_leak_labels(spark):
    samples = make_df(spark, "fold int, x int, label int", [(0, 0, 0), (1, 1, 1)] * 100)
    scored_pdf = out_of_fold_scores(samples, 3).toPandas()
    assert ((scored_pdf.score > 0.5) == (scored_pdf.label == 0)).all()
    single_fold_df = out_of_fold_scores(samples.where(col("fold") == 0), 2)
    assert {row.score for row in single_fold_df.collect()} == {0.5}


def test_training_set_keeps_labelled_samples_at_full_precision_across_partitions(spark):
    label = when(col("id") % 10 > 0, col("id") % 2)
    samples = spark.range(30_000).withColumns({"x": col("id") / 7, "label": label})
    training_set = build_training_set(
        samples, ["x"], fold=col("id") % 3, folds=4, keys=["id"]
    )
    assert (training_set.fold_sizes, training_set.size(without_fold=0)) == (
        [9000, 9000, 9000, 0],
        18_000,
    )
    assert_same_rows(
        training_set.rows.select("x", "label"), samples.dropna().select("x", "label")
    )
    assert training_set.rows.select(spark_partition_id()).distinct().count() == 3


def test_multi_batch_search_keeps_first_best_trial_and_its_models(spark):
    samples = make_df(
        spark,
        "fold int, x int, label int",
        [(n % 2, n % 3, int(n % 3 == 1)) for n in range(120)],
    )
    shallow, deep = (TreeSettings(1, depth, 0.1, 1.0, 1.0, 1) for depth in (1, 2))
    training_set = build_training_set(
        samples, ["x"], fold=col("fold"), folds=2, keys=["x"]
    )
    search = search_hyperparameters(
        training_set, [shallow, shallow, shallow, deep, deep]
    )
    assert [trial.mean_skill for trial in search.trials] == [0.75, 0.75, 0.75, 1, 1]
    assert search.best is search.trials[3]
    assert [booster.trees.trees[0].depth for booster in search.per_fold] == [2, 2]


def test_feature_matrix_model_scores_and_explains_labelled_rows_after_first_week(
    spark, small_dir
):
    result = models.train_on_feature_matrix(
        spark, small_dir, budget=replace(TINY_BUDGET, depths=(6, 6))
    ).toArrow()
    expected_sql = """
        SELECT ubigeo, epi_week_start, label_t4 AS outbreak_label
        FROM {{ outbreak_labels }} SEMI JOIN districts USING (ubigeo) WHERE disease = 'dengue'
        QUALIFY row_number() OVER (PARTITION BY ubigeo ORDER BY epi_week_start) > 1 AND label_t4 IS NOT NULL"""
    assert_same_rows(
        result.select([*PANEL_KEY, "outbreak_label"]), run_sql(small_dir, expected_sql)
    )
    pdf = result.to_pandas()
    assert roc_auc(pdf.risk_score, pdf.outbreak_label) >= 0.85
    assert pdf.risk_score.mean() == pytest.approx(pdf.outbreak_label.mean(), abs=0.03)
    drivers = set(map(tuple, pdf.top_drivers))
    assert len(drivers) > 5 and {len(set(names)) for names in drivers} == {3}


def test_prediction_audit_matches_feature_matrix_and_reproduces_published_score(
    spark, rough_dir
):
    audits = models.prediction_audit(spark, rough_dir, TINY_BUDGET).collect()
    matrix = {
        tuple(row[:2]): row.asDict()
        for row in features.feature_matrix(spark, rough_dir).collect()
    }
    assert (
        len(audits)
        == read_table(spark, rough_dir, "api_requests")
        .where(col("endpoint") == "features")
        .count()
    )
    for audit in audits:
        as_of_keys = [
            key
            for key in matrix
            if key[0] == audit.ubigeo and key[1] <= (audit.reference_date or week(-999))
        ]
        if not as_of_keys:
            assert set(audit[3:]) == {None}
            continue
        row, feature_names = matrix[max(as_of_keys)], [
            name for name, _ in audit.features
        ]
        assert audit[3:6] == (row["epi_week_start"], "v0.1.0", "v1")
        assert feature_names == sorted(set(feature_names)) and len(feature_names) == 45
        assert dict(audit.features) == pytest.approx(
            {name: row[name] or 0 for name in feature_names}
        )
        assert audit.replayed_score == audit.published_score
    assert len({audit.published_score for audit in audits}) > 3


def test_case_regressor_beats_mean_baseline_and_matches_total_cases(spark, small_dir):
    result = models.train_case_ensemble(spark, small_dir, SMALL_BUDGET)
    assert_same_rows(
        result.select(*PANEL_KEY, col("cases_t4").alias("label")),
        load_known_targets(small_dir, "cases_t4"),
    )
    pdf = result.toPandas()
    baseline_mae = (pdf.cases_t4.mean() - pdf.cases_t4).abs().mean()
    assert (pdf.oof_prediction - pdf.cases_t4).abs().mean() < 0.7 * baseline_mae
    assert pdf.oof_prediction.sum() / pdf.cases_t4.sum() == pytest.approx(1, abs=0.05)


def test_hyperparameter_search_flags_best_trial(spark, small_dir):
    trials = (
        models.hyperparameter_search(spark, small_dir, SMALL_BUDGET)
        .orderBy("trial")
        .collect()
    )
    assert [trial.is_best for trial in trials] == [
        trial is max(trials, key=lambda t: t.mean_auc) for trial in trials
    ]
    assert max(trial.mean_auc for trial in trials) >= 0.8
    for trial in trials:
        assert (
            trial.mean_auc == pytest.approx(np.nanmean(np.array(trial.fold_auc, float)))
            and len(trial.fold_auc) == 5
        )


def test_train_all_models_reports_sample_counts_per_disease_and_horizon(
    spark, tiny_dir
):
    runs = models.train_all_models(
        spark, tiny_dir, TreeSettings(n_estimators=1, max_depth=1)
    )
    expected_sql = """
        SELECT disease, substr(horizon, 8)::INT AS horizon_weeks, count(*) AS n_samples, sum(label)::BIGINT n_positive
        FROM (FROM {{ outbreak_labels }} SEMI JOIN districts USING (ubigeo))
        UNPIVOT (label FOR horizon IN (label_t4, label_t8, label_t12)) GROUP BY ALL"""
    assert_same_rows(runs.select(*runs.columns[:4]), run_sql(tiny_dir, expected_sql))


def test_ensemble_scores_every_row_and_is_calibrated(spark, small_dir):
    pdf = models.ensemble_score(spark, small_dir, budget=SMALL_BUDGET).toPandas()
    assert len(pdf) == read_table(spark, small_dir, "district_weeks").count()
    np.testing.assert_allclose(pdf.risk_score, 0.6 * pdf.p_tuned + 0.4 * pdf.p_fixed)
    assert pdf.risk_score.between(0, 1).all()
    labelled = pdf.dropna()
    assert roc_auc(labelled.risk_score, labelled.outbreak_label) >= 0.85
    assert labelled.risk_score.mean() == pytest.approx(
        labelled.outbreak_label.mean(), abs=0.01
    )


def test_backtest_meets_auc_threshold_on_holdout_period(spark, small_dir):
    pdf = models.holdout_backtest(spark, small_dir).toPandas()
    assert str(pdf.epi_week_start.min()) == "2023-10-02"
    assert roc_auc(pdf.probability, pdf.outbreak_label) >= 0.8


def test_forecasts_have_nested_intervals_and_vary_by_district(spark, rough_dir):
    pdf = models.district_forecast(
        spark, rough_dir, settings=SMALL_TREE_SETTINGS
    ).toPandas()
    assert len(pdf) == 4 * pdf.ubigeo.nunique() and pdf.notna().all(axis=None)
    bounds = pdf[
        [
            "ci_95_lower",
            "ci_80_lower",
            "outbreak_probability",
            "ci_80_upper",
            "ci_95_upper",
        ]
    ].to_numpy()
    assert (np.diff(bounds, prepend=0, append=1) >= 0).all() and (
        bounds[:, 0] < bounds[:, -1]
    ).all()
    assert (bounds == bounds.round(3)).all()
    assert pdf.expected_cases.min() >= 0 and pdf.expected_cases.nunique() > 4


def test_published_forecasts_contain_each_origin_week_once(spark, rough_dir):
    published_df = models.publish_forecasts(
        spark, rough_dir, diseases=["malaria"], settings=SHALLOW_TREE_SETTINGS
    )
    expected = """
        SELECT ubigeo, epi_week_start AS origin_week, unnest(generate_series(1, 12)) AS week_offset,
            'v0.1.0' AS model_version, epi_week_start + INTERVAL '7 days 6 hours' AS generated_at
        FROM district_weeks WHERE epi_week_start IN ('2023-12-25', '2024-01-01')"""
    expected = run_sql(rough_dir, expected)
    assert_same_rows(published_df.dropna().select(*expected.column_names), expected)


def test_attribution_explains_every_panel_row(spark, rough_dir):
    pdf = models.feature_attribution(spark, rough_dir).toPandas()
    assert (
        len(pdf)
        == len(AUDIT_FEATURES) * read_table(spark, rough_dir, "district_weeks").count()
    )
    totals = pdf.groupby(PANEL_KEY).agg(
        {"contribution": "sum", "base_value": "first", "margin": "first"}
    )
    np.testing.assert_allclose(
        totals.base_value + totals.contribution, totals.margin, atol=1e-9
    )
    assert totals.margin.nunique() > 1 and pdf.notna().all(axis=None)
