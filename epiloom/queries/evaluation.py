"""Targets, validation splits, and evaluation metrics for the published scores."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.domain import DISTRICT_COL, HORIZONS_WEEKS, PANEL_KEY, SCORE_KEY, WEEK_COL
from epiloom.operators.calibration import calibration_report
from epiloom.operators.folds import add_spatial_folds, add_temporal_split, random_fold
from epiloom.operators.metrics import (
    mean_absolute_error,
    alert_outcomes,
    approximate_metrics,
    ranking_metrics,
    scored_samples,
    join_outcomes,
)
from epiloom.operators.risk import get_current_scores
from epiloom.operators.targets import build_case_targets, build_outbreak_targets
from epiloom.sources.tables import read_table


def _read_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_weeks").select(*PANEL_KEY)


def _load_scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    risk_scores = read_table(spark, data_dir, "risk_scores")
    panel = read_table(spark, data_dir, "district_weeks")
    return scored_samples(get_current_scores(risk_scores), panel)


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's cases and incidence 4, 8 and 12 rows after every district-week.

    One row per district, disease and week. These are the regression targets; they are null beyond the end of a
    series.
    """
    return build_case_targets(read_table(spark, data_dir, "district_weeks"))


def outbreak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each disease reaches the district's outbreak threshold 4, 8 and 12 rows after every week.

    One row per district, disease and week. The threshold is the district's own 90th percentile, so outbreaks are
    defined relative to each district, regardless of its size.
    """
    label_cols = [f"label_t{horizon}" for horizon in HORIZONS_WEEKS]
    return build_outbreak_targets(read_table(spark, data_dir, "district_weeks")).select(
        *SCORE_KEY, "threshold", *label_cols
    )


def spatial_block_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel into five cross-validation folds of whole 50 km blocks.

    One row per panel row. Nearby districts share outbreaks, so training and testing on the same area would leak
    information and inflate the metrics. A district code without a boundary has no fold.
    """
    return add_spatial_folds(
        _read_panel_keys(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel into five random folds, for use when district centroids are unavailable.

    A row's fold depends only on its key and the seed.
    """
    return _read_panel_keys(spark, data_dir).withColumn("fold", random_fold())


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel into training weeks and a holdout of the latest six months.

    One row per panel row. The cutoff is the same for all districts, so no held-out week comes before a training
    week.
    """
    return add_temporal_split(_read_panel_keys(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, average precision and Brier score of each disease's published scores.

    Each current score is evaluated against the outbreak label four rows later. The two ranking metrics are null
    for a disease with only one outcome class.
    """
    return ranking_metrics(_load_scored_samples(spark, data_dir), ["disease"])


def weekly_skill_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly metrics for the published scores, with ROC AUC approximated to within 0.01.

    One row per disease and week, which reveals model degradation sooner than the pooled metrics do. Counts and the
    Brier score are exact.
    """
    return approximate_metrics(
        _load_scored_samples(spark, data_dir), ["disease", WEEK_COL]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid from published score to outbreak probability per disease and report the Brier score improvement.

    A model can rank well and still be over- or underconfident, which matters because alert levels are fixed
    thresholds. Diseases with only one outcome class or one distinct score are omitted.
    """
    return calibration_report(_load_scored_samples(spark, data_dir), "disease")


def case_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the published case forecasts, by disease and model run.

    Each current forecast is compared with the case count four rows later. Runs missing from ``model_runs`` have a
    null ``model_version``.
    """
    risk_scores = read_table(spark, data_dir, "risk_scores")
    panel = read_table(spark, data_dir, "district_weeks")
    runs = read_table(spark, data_dir, "model_runs")
    outcomes = join_outcomes(get_current_scores(risk_scores), panel)
    errors = mean_absolute_error(
        outcomes, ["disease", "run_id"], "expected_cases", "actual_cases"
    )
    errors_with_version = errors.join(
        runs.select("run_id", "model_version"), "run_id", "left"
    )
    return errors_with_version.select(
        "disease", "run_id", "model_version", "n_samples", "mae"
    )


def alert_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, false alarms and misses at each alert threshold, by disease and region.

    Use this to choose thresholds: it shows the trade-off between false alarms and detected outbreaks at each level.
    """
    samples_with_region = _load_scored_samples(spark, data_dir).join(
        read_table(spark, data_dir, "districts"), DISTRICT_COL
    )
    return alert_outcomes(samples_with_region, ["disease", "region"])
