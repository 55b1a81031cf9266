import numpy as np
import pytest
from pyspark.sql.functions import col

from epiloom.operators.calibration import calibration_report
from epiloom.operators.folds import add_spatial_folds
from epiloom.operators.metrics import approximate_metrics, ranking_metrics
from epiloom.operators.targets import build_outbreak_targets
from epiloom.queries import evaluation
from epiloom.queries.statements import load_statement
from tests.support import (
    assert_same_rows,
    make_district_grid,
    column,
    run_sql,
    make_weekly_series,
    make_df,
)

SAMPLE_SCHEMA = "disease string, score double, label int"


def make_samples(spark, **groups):
    return make_df(
        spark,
        SAMPLE_SCHEMA,
        [(name, *sample) for name, samples in groups.items() for sample in samples],
    )


def assert_minimizes_cross_entropy(fit, scores, labels):
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    probability = 1 / (1 + np.exp(-(fit.slope * scores + fit.intercept)))
    residuals = probability - np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    assert [residuals.mean(), (residuals * scores).mean()] == pytest.approx(
        [0, 0], abs=1e-10
    )
    brier_scores = [
        np.mean((scores - labels) ** 2),
        np.mean((probability - labels) ** 2),
    ]
    assert [fit.brier_before, fit.brier_after] == pytest.approx(brier_scores)
    assert (fit.n_samples, fit.n_positive) == (len(labels), positives)


def test_outbreak_threshold_is_interpolated_and_inclusive(spark):
    labelled = build_outbreak_targets(
        make_weekly_series(spark, dengue_cases=[0, 10, None, 20, 100, 30]),
        ["dengue"],
        [1],
    )
    assert set(column(labelled, "threshold")) == {72}
    assert column(labelled, "label_t1") == [0, None, 0, 1, 0, None]
    tied = build_outbreak_targets(
        make_weekly_series(spark, dengue_cases=[1] * 5 + [7] * 3), ["dengue"], [1]
    )
    assert column(tied, "label_t1")[4:7] == [1, 1, 1]


def test_ranking_metrics_handle_ties_and_single_class(spark):
    mixed = zip([0.1, 0.4, 0.4, 0.8, 0.8, 0.9], [0, 0, 1, 1, 0, 1])
    a, b = (
        ranking_metrics(make_samples(spark, a=mixed, b=[(0.5, 1)]), ["disease"])
        .orderBy("disease")
        .collect()
    )
    assert a[1:] == pytest.approx((6, 3, 7 / 9, 34 / 45, 0.61 / 3))
    assert b[1:] == (1, 1, None, None, 0.25)


def test_scores_clustered_in_one_bin_are_ranked_exactly(spark):
    clustered = [(0.5 + n * 1e-9, int(n >= 10)) for n in range(20)]
    metrics_df = approximate_metrics(
        make_samples(spark, a=clustered, b=[(0.1, 1), (0.9, 0)], c=[(0.1, 0)]),
        ["disease"],
    )
    assert column(metrics_df, "auc_roc", ["disease"]) == [1, 0, None]


def test_calibration_of_published_scores_minimises_cross_entropy(spark, small_dir):
    samples = run_sql(small_dir, load_statement("scored_samples")).to_pandas()
    fits = evaluation.probability_calibration(spark, small_dir).collect()
    assert len(fits) == 5
    for fit in fits:
        disease_samples = samples[samples.disease == fit.disease]
        assert_minimizes_cross_entropy(
            fit, disease_samples.score.to_numpy(), disease_samples.label.to_numpy()
        )


def test_calibration_fits_separable_and_clustered_groups_and_skips_degenerate_ones(
    spark,
):
    groups = {
        "separable": [(n / 200, int(n >= 190)) for n in range(200)],
        "crowded": [(0.3 + n * 1e-6, int(n % 3 == 0 or n > 30)) for n in range(40)],
        "one_class": [(0.1, 1), (0.2, 1)],
        "one_score": [(0.5, 0), (0.5, 1)],
    }
    fits = calibration_report(make_samples(spark, **groups), "disease").collect()
    assert {fit.disease for fit in fits} == {"separable", "crowded"}
    for fit in fits:
        assert_minimizes_cross_entropy(fit, *np.array(groups[fit.disease]).T)
    assert calibration_report(make_samples(spark), "disease").isEmpty()


@pytest.mark.parametrize("block_km", [50, 5])
def test_spatial_folds_are_balanced_and_never_split_blocks(spark, block_km):
    side = block_km * 500
    districts = make_district_grid(spark, 8, 6, side).withColumn(
        "centroid_x_m", col("centroid_x_m") - 2 * side
    )
    df = districts.select("ubigeo").union(
        make_df(spark, "ubigeo string", [("unknown",)])
    )
    folds = add_spatial_folds(df, districts, block_km=block_km)
    assert_same_rows(
        folds,
        add_spatial_folds(
            df.repartition(3), districts.repartition(2), block_km=block_km
        ),
    )
    folds_pdf = folds.toPandas().set_index("ubigeo")
    assert (
        folds_pdf.block_id["000000"] == "-1_0" and folds_pdf.loc["unknown"].isna().all()
    )
    assert folds_pdf.groupby("block_id").fold.nunique().tolist() == [1] * 12
    assert sorted(folds_pdf.groupby("fold").block_id.nunique()) == [2, 2, 2, 3, 3]


def test_random_folds_are_balanced_and_not_grouped_by_district(spark, small_dir):
    folds = evaluation.random_folds(spark, small_dir).toPandas()
    assert (
        abs(folds.fold.value_counts().reindex(range(5)) - len(folds) / 5)
        <= 2 * len(folds) ** 0.5
    ).all()
    per_district = folds.groupby("ubigeo").fold.agg(["size", "nunique"])
    assert (per_district[per_district["size"] > 100]["nunique"] == 5).all()
