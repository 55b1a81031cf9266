"""Sigmoid calibration of scores (Platt 1999), fitting several groups in a few shared passes."""

from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, floor, lit, when

from epiloom.operators.metrics import brier_score, count_by_score, sample_counts
from epiloom.runtime import materialise

_SCORE_COUNT_COLUMNS = ["score", "positives", "negatives"]
_HISTOGRAM_BINS = 2048
_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
_STEP_TOLERANCE = 1e-6


class Sigmoid(NamedTuple):
    """A mapping from score to probability, with log-odds linear in the score."""

    slope: float
    intercept: float

    def __call__(self, score: Column) -> Column:
        return logistic(score * self.slope + self.intercept)


def logistic(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def fit_sigmoids(
    samples: DataFrame, group_col: str, exact: bool = False
) -> dict[object, Sigmoid]:
    """Fit a sigmoid that predicts ``label`` from ``score`` for each of a small number of groups.

    The fit uses a fine-grained score histogram, which takes a single pass and is accurate to about six decimals.
    With ``exact``, one or two passes over all distinct scores refine it. Labels are smoothed to (P+1)/(P+2) and
    1/(N+2), which keeps the parameters finite when the classes are perfectly separable.
    """
    counts = count_by_score(samples, [group_col])
    return _fit_from_counts(materialise(counts) if exact else counts, group_col, exact)


def calibration_report(samples: DataFrame, group_col: str) -> DataFrame:
    """Report each group's exact sigmoid fit and its Brier score before and after calibration.

    Only groups with both classes and more than one distinct score are included.
    """
    counts = materialise(count_by_score(samples, [group_col]))
    slope, intercept = _lookup_group_values(
        group_col, _fit_from_counts(counts, group_col, exact=True), 2
    )
    return (
        counts.groupBy(group_col)
        .agg(
            *sample_counts(),
            F.max(slope).alias("slope"),
            F.max(intercept).alias("intercept"),
            brier_score(col("score")).alias("brier_before"),
            brier_score(logistic(col("score") * slope + intercept)).alias(
                "brier_after"
            ),
            (
                (F.sum("positives") > 0) & (F.sum("negatives") > 0) & (count("*") > 1)
            ).alias("fits"),
        )
        .where(col("fits"))
        .drop("fits")
    )


def _fit_from_counts(
    counts: DataFrame, group_col: str, exact: bool
) -> dict[object, Sigmoid]:
    """Fit on a small histogram first, so that Newton's method needs only one or two passes over all scores."""
    histograms = _build_histograms(counts, group_col)
    class_totals = {
        key: (positives.sum(), negatives.sum())
        for key, (_, positives, negatives) in histograms.items()
    }
    targets = {
        key: ((p + 1) / (p + 2), 1 / (n + 2)) for key, (p, n) in class_totals.items()
    }

    def evaluate_on_histogram(
        trial_params: Mapping[object, np.ndarray],
    ) -> dict[object, np.ndarray]:
        return {
            key: np.sum(
                _cross_entropy_terms(np, *histograms[key], *targets[key], *params),
                axis=1,
            )
            for key, params in trial_params.items()
        }

    def evaluate_on_all_scores(
        trial_params: Mapping[object, np.ndarray],
    ) -> dict[object, np.ndarray]:
        param_cols = _lookup_group_values(
            group_col,
            {key: (*targets[key], *params) for key, params in trial_params.items()},
            4,
        )
        inputs = counts.select(group_col, *_SCORE_COUNT_COLUMNS, *param_cols).toDF(
            group_col, *_SCORE_COUNT_COLUMNS, "high", "low", "slope", "intercept"
        )
        terms = _cross_entropy_terms(F, *map(col, inputs.columns[1:]))
        sums = inputs.dropna().groupBy(group_col).agg(*map(F.sum, terms)).collect()
        return {key: np.array(values) for key, *values in sums}

    initial_params = {
        key: np.array([0.0, np.log((p + 1) / (n + 1))])
        for key, (p, n) in class_totals.items()
    }
    fitted_params = _minimise_with_newton(evaluate_on_histogram, initial_params)
    if exact:
        fitted_params = _minimise_with_newton(evaluate_on_all_scores, fitted_params)
    return {key: Sigmoid(*params.tolist()) for key, params in fitted_params.items()}


def _build_histograms(counts: DataFrame, group_col: str) -> dict[object, np.ndarray]:
    """Collect each group's mean score and class counts per bin. A softsign transform bounds the number of bins."""
    score = col("score")
    num_samples = col("positives") + col("negatives")
    binned = counts.groupBy(
        group_col, floor(score / (1 + F.abs(score)) * _HISTOGRAM_BINS).alias("bin")
    )
    bin_stats = binned.agg(
        F.sum(score * num_samples) / F.sum(num_samples),
        F.sum("positives"),
        F.sum("negatives"),
    )
    histogram_pdf = (
        bin_stats.toDF(group_col, "bin", *_SCORE_COUNT_COLUMNS)
        .toArrow()
        .to_pandas()
        .sort_values("bin")
    )
    return {
        key: rows[_SCORE_COUNT_COLUMNS].to_numpy(float).T
        for key, rows in histogram_pdf.groupby(group_col)
    }


def _cross_entropy_terms(
    xp: ModuleType,
    score,
    positives,
    negatives,
    positive_target,
    negative_target,
    slope,
    intercept,
) -> list:
    """Compute each score's contribution to the cross-entropy, its gradient and its Hessian, as columns or arrays."""
    num_samples = positives + negatives
    target_sum = positives * positive_target + negatives * negative_target
    logit = score * slope + intercept
    softplus = (logit + xp.abs(logit)) / 2 + xp.log1p(xp.exp(-xp.abs(logit)))
    probability = xp.exp(logit - softplus)
    loss = num_samples * softplus - target_sum * logit
    residual = num_samples * probability - target_sum
    curvature = num_samples * probability * (1 - probability)
    return [
        loss,
        residual * score,
        residual,
        curvature * score * score,
        curvature * score,
        curvature,
    ]


def _minimise_with_newton(
    evaluate: Callable, initial_params: Mapping[object, np.ndarray]
) -> dict[object, np.ndarray]:
    """Run Newton's method for all groups at once, halving any step that increases a group's loss."""
    best_params = dict(initial_params)
    best_loss = dict.fromkeys(initial_params, np.inf)
    trial_params = dict(initial_params)
    for _ in range(_MAX_ITERATIONS):
        if not trial_params:
            break
        for key, (loss, *gradient, hess_slope, hess_cross, hess_intercept) in evaluate(
            trial_params
        ).items():
            if loss > best_loss[key] * (1 + 1e-12):
                trial_params[key] = (trial_params[key] + best_params[key]) / 2
                continue
            step = np.linalg.lstsq(
                [[hess_slope, hess_cross], [hess_cross, hess_intercept]],
                gradient,
                rcond=1e-14,
            )[0]
            best_params[key], best_loss[key], trial_params[key] = (
                trial_params[key],
                loss,
                trial_params[key] - step,
            )
            if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(best_params[key]))):
                best_params[key] = trial_params.pop(key)
    return best_params


def _lookup_group_values(
    group_col: str, values_by_group: Mapping[object, Sequence[float]], width: int
) -> list[Column]:
    """Look up the values for each row's group as ``width`` columns, which are null for unknown groups."""
    branches = [
        when(col(group_col) == key, lit(list(map(float, values))))
        for key, values in values_by_group.items()
    ]
    group_values = coalesce(*branches, lit(None).cast("array<double>"))
    return [group_values[i] for i in range(width)]
