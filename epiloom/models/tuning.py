"""Cross-validated hyperparameter search for gradient-boosted trees."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epiloom.domain import SEED
from epiloom.models.boosting import (
    Booster,
    TreeSettings,
    add_held_out_scores,
    fit_per_fold,
)
from epiloom.models.design import CLASSIFICATION
from epiloom.models.training_set import TrainingSet
from epiloom.operators.metrics import mean_absolute_error, ranking_metrics
from epiloom.runtime import map_concurrently

# Search ranges for hyperparameters that do not drive training cost. The learning rate and penalties use a log scale.
LEARNING_RATE_RANGE = (0.01, 0.3)
PENALTY_RANGE = (1e-4, 10.0)
SAMPLING_FRACTION_RANGE = (0.5, 1.0)
CHILD_WEIGHT_RANGE = (1, 20)

# Every trial fits all of its folds at once.
MAX_CONCURRENT_TRIALS = 3


@dataclass(frozen=True)
class TuningBudget:
    """A run's training budget: trial count, the tuned model's size ranges and the fixed model's tree count.

    With ``halving``, weak trials are pruned early and the search is checkpointed; see ``models.halving``.
    """

    trials: int = 50
    trees: tuple[int, int] = (200, 1500)
    depths: tuple[int, int] = (3, 10)
    fixed_trees: int = TreeSettings.n_estimators
    halving: bool = False

    def __post_init__(self) -> None:
        ranges_are_valid = all(
            1 <= low <= high for low, high in (self.trees, self.depths)
        )
        if self.trials < 1 or self.fixed_trees < 1 or not ranges_are_valid:
            raise ValueError(
                f"A budget needs positive numbers and rising ranges; got {self}"
            )

    def fixed_settings(self) -> TreeSettings:
        """Return the settings of the ensemble's fixed model."""
        return TreeSettings(n_estimators=self.fixed_trees)

    def draw_settings(self, seed: int = SEED) -> list[TreeSettings]:
        """Sample settings from a Latin hypercube: one stratum per trial and axis, so a few trials span every range."""
        rng = np.random.default_rng(seed)

        def sample_floats(low: float, high: float) -> np.ndarray:
            positions = rng.permutation(self.trials) + rng.random(self.trials)
            return low + (high - low) * positions / self.trials

        def sample_integers(low: int, high: int) -> np.ndarray:
            return sample_floats(low, high + 1).astype(int)

        axes = [
            sample_integers(*self.trees),
            sample_integers(*self.depths),
            np.exp(sample_floats(*np.log(LEARNING_RATE_RANGE))),
            sample_floats(*SAMPLING_FRACTION_RANGE).round(4),
            sample_floats(*SAMPLING_FRACTION_RANGE).round(4),
            sample_integers(*CHILD_WEIGHT_RANGE),
            np.exp(sample_floats(*np.log(PENALTY_RANGE))),
            np.exp(sample_floats(*np.log(PENALTY_RANGE))),
        ]
        return [
            TreeSettings(*values) for values in zip(*(axis.tolist() for axis in axes))
        ]


FULL_BUDGET = TuningBudget(halving=True)

# For interactive use: about a minute instead of hours, at a small cost in model performance.
QUICK_BUDGET = TuningBudget(trials=3, trees=(8, 16), depths=(3, 6), fixed_trees=10)
QUICK_TREE_SETTINGS = TreeSettings(
    n_estimators=8, max_depth=4, learning_rate=0.4, subsample=1.0, colsample=1.0
)


@dataclass(frozen=True)
class Trial:
    """A cross-validated candidate. ``fold_skill`` holds each fold's ROC AUC or negated MAE, ``None`` if undefined."""

    settings: TreeSettings
    fold_skill: list[float | None]

    @property
    def mean_skill(self) -> float | None:
        """The mean of the defined fold metrics, or ``None`` if there are none."""
        valid_metrics = [metric for metric in self.fold_skill if metric is not None]
        return fmean(valid_metrics) if valid_metrics else None


@dataclass(frozen=True)
class SearchResult:
    """All trials, the best trial by ``mean_skill`` (the first, if tied), and that trial's per-fold boosters."""

    trials: list[Trial]
    best: Trial
    per_fold: list[Booster]


def search_hyperparameters(
    training: TrainingSet, candidates: Sequence[TreeSettings]
) -> SearchResult:
    """Cross-validate every candidate on the training set's folds. Only the best trial's models are kept."""

    def run_trial(settings: TreeSettings) -> tuple[Trial, list[Booster]]:
        fold_models = fit_per_fold(training, settings)
        return (
            Trial(
                settings,
                compute_fold_metrics(
                    training, add_held_out_scores(training.rows, fold_models)
                ),
            ),
            fold_models,
        )

    def get_trial_score(result: tuple[Trial, list[Booster]]) -> float:
        trial, _ = result
        return -math.inf if trial.mean_skill is None else trial.mean_skill

    trials, best = [], []
    for batch in batched(candidates, MAX_CONCURRENT_TRIALS):
        results = map_concurrently(training.spark, run_trial, batch)
        trials += [trial for trial, _ in results]
        best = [max(best + results, key=get_trial_score)]
    return SearchResult(trials, *best[0])


def compute_pooled_metrics(
    training: TrainingSet, fold_models: Sequence[Booster]
) -> dict[str, float | None]:
    """Compute the run table's metrics from the out-of-fold scores, pooled across all folds.

    If only one class is present, a classifier cannot be evaluated, so only its sample counts are populated.
    """
    scored_df = add_held_out_scores(training.rows, fold_models)
    if training.task != CLASSIFICATION:
        return (
            mean_absolute_error(scored_df)
            .withColumnRenamed("mae", "oof_mae")
            .first()
            .asDict()
        )
    metrics_row = ranking_metrics(scored_df, [], training.size()).first()
    oof_metrics = {
        "oof_auc_roc": metrics_row.auc_roc,
        "oof_auc_pr": metrics_row.average_precision,
        "oof_brier": metrics_row.brier,
    }
    counts = {"n_samples": metrics_row.n_samples, "n_positive": metrics_row.n_positive}
    return counts | (
        dict.fromkeys(oof_metrics) if metrics_row.auc_roc is None else oof_metrics
    )


def compute_fold_metrics(
    training: TrainingSet, scored_df: DataFrame
) -> list[float | None]:
    """Compute ``Trial.fold_skill`` from training rows that have a held-out ``score``."""
    if training.task == CLASSIFICATION:
        metrics_df = ranking_metrics(scored_df, ["fold"], training.size()).select(
            "fold", "auc_roc"
        )
    else:
        metrics_df = mean_absolute_error(scored_df, ["fold"]).select(
            "fold", -col("mae")
        )
    metric_by_fold = dict(metrics_df.collect())
    return [metric_by_fold.get(fold) for fold in training.folds]
