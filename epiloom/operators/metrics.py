"""Evaluation metrics for comparing predictions with observed outcomes.

Samples have a ``score`` and a binary ``label`` (0 or 1). Ranking metrics are computed from counts per distinct
score, and groups of unknown size are never sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from epiloom.domain import ALERT_THRESHOLDS, SCORE_KEY, WEEK_COL
from epiloom.operators.targets import build_outbreak_targets
from epiloom.primitives.skew import add_running_totals
from epiloom.runtime import materialise

PUBLISHED_HORIZON_WEEKS = 4
SCORE_BINS = 4096
MAX_AUC_ERROR = 0.01


def join_outcomes(
    scores: DataFrame, panel: DataFrame, horizon: int = PUBLISHED_HORIZON_WEEKS
) -> DataFrame:
    """Join current scores to ``actual_cases`` and the outbreak ``label``, dropping scores with no outcome yet."""
    outcomes = build_outbreak_targets(panel, horizons=[horizon]).select(
        *SCORE_KEY,
        col(f"cases_t{horizon}").alias("actual_cases"),
        col(f"label_t{horizon}").alias("label"),
    )
    # Thresholds need the full history, but only the weeks since the first score are shuffled for the join.
    in_scored_period = col(WEEK_COL) >= scores.agg(F.min(WEEK_COL)).scalar()
    return scores.hint("merge").join(
        outcomes.filter(in_scored_period).dropna(subset="actual_cases"), SCORE_KEY
    )


def scored_samples(scores: DataFrame, panel: DataFrame) -> DataFrame:
    """Build labelled evaluation samples from published outbreak probabilities."""
    labelled = join_outcomes(scores, panel).filter(col("risk_score").isNotNull())
    return labelled.select(*SCORE_KEY, col("risk_score").alias("score"), "label")


def count_by_score(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    return samples.groupBy(*group_cols, "score").agg(*_class_counts())


def sample_counts() -> list[Column]:
    """Return aggregate expressions for the total and positive sample counts over ``count_by_score`` output."""
    counts = {
        "n_samples": col("positives") + col("negatives"),
        "n_positive": col("positives"),
    }
    return [
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
    ]


def brier_score(probability: Column) -> Column:
    """Return an aggregate expression for a probability's mean squared error over ``count_by_score`` output."""
    positives = col("positives")
    negatives = col("negatives")
    return F.sum(
        positives * (1 - probability) ** 2 + negatives * probability**2
    ) / F.sum(positives + negatives)


def ranking_metrics(
    samples: DataFrame,
    group_cols: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute sample counts, exact ``auc_roc`` and ``average_precision``, and the ``brier`` score per group.

    Tied pairs count as 0.5 in the ROC AUC, and precision is not interpolated. Both metrics are null for groups
    with only one class. ``max_group_size`` is an optional upper bound on the size of any group.
    """
    ranked = _cumulative_class_counts(
        count_by_score(samples, group_cols), group_cols, "score", max_group_size
    )
    positives = col("positives")
    precision = col("positives_so_far") / (
        col("positives_so_far") + col("negatives_so_far")
    )
    return ranked.groupBy(*group_cols).agg(
        *sample_counts(),
        _roc_auc().alias("auc_roc"),
        when(
            _positive_negative_pair_count() > 0,
            F.sum(positives * precision) / F.sum(positives),
        ).alias("average_precision"),
        brier_score(col("score")).alias("brier"),
    )


def approximate_metrics(
    samples: DataFrame,
    group_cols: Sequence[str],
    num_bins: int = SCORE_BINS,
    max_error: float = MAX_AUC_ERROR,
) -> DataFrame:
    """Compute exact counts and ``brier`` score, and ``auc_roc`` accurate to within ``max_error``, per group.

    Scores in [0, 1] are binned so that each group shuffles at most one row per bin per task. Only pairs in the
    same bin can be misranked, each by 0.5, which bounds the AUC error. Groups whose scores are so tightly
    clustered that this bound exceeds ``max_error`` fall back to the exact computation.
    """
    score = col("score")
    binned = samples.groupBy(*group_cols, floor(score * num_bins).alias("bin")).agg(
        *_class_counts(),
        F.sum((score - col("label")) ** 2).alias("squared_error"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    ambiguous_pairs = F.sum(
        col("mixed").cast("double") * col("positives") * col("negatives")
    )
    estimates = materialise(
        _cumulative_class_counts(binned, group_cols, "bin", num_bins + 1)
        .groupBy(*group_cols)
        .agg(
            *sample_counts(),
            _roc_auc().alias("auc_roc"),
            (F.sum("squared_error") / F.sum(col("positives") + col("negatives"))).alias(
                "brier"
            ),
            (ambiguous_pairs / 2 > max_error * _positive_negative_pair_count()).alias(
                "doubtful"
            ),
        )
    )
    accepted = estimates.filter(~col("doubtful")).drop("doubtful")
    needs_exact = estimates.filter(col("doubtful"))
    if needs_exact.isEmpty():
        return accepted
    exact = ranking_metrics(
        samples.join(needs_exact, list(group_cols), "left_semi"), group_cols
    )
    return accepted.unionByName(exact.select(*accepted.columns))


def mean_absolute_error(
    samples: DataFrame,
    group_cols: Sequence[str] = (),
    predicted: str = "score",
    actual: str = "label",
) -> DataFrame:
    """Compute ``n_samples`` and the mean absolute error ``mae`` per group, ignoring rows where either value is null."""
    errors = samples.select(
        *group_cols, F.abs(col(predicted) - col(actual)).alias("error")
    ).dropna(subset="error")
    return errors.groupBy(*group_cols).agg(
        F.count("*").alias("n_samples"), avg("error").alias("mae")
    )


def alert_outcomes(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, precision and recall per group at each alert level's threshold."""
    is_outbreak = col("label") == 1
    level_metrics = []
    for level, threshold in ALERT_THRESHOLDS.items():
        is_alert = col("score") >= threshold
        true_positives = count_if(is_alert & is_outbreak)
        level_metrics.append(
            struct(
                lit(level).alias("alert_level"),
                true_positives.alias("hits"),
                count_if(is_alert & ~is_outbreak).alias("false_alarms"),
                count_if(~is_alert & is_outbreak).alias("misses"),
                count_if(~is_alert & ~is_outbreak).alias("quiet"),
                try_divide(true_positives, count_if(is_alert)).alias("precision"),
                try_divide(true_positives, count_if(is_outbreak)).alias("recall"),
            )
        )
    return (
        samples.groupBy(*group_cols)
        .agg(array(*level_metrics).alias("levels"))
        .select(*group_cols, inline("levels"))
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _cumulative_class_counts(
    counts: DataFrame, group_cols: Sequence[str], order: str, max_group_size: int | None
) -> DataFrame:
    return add_running_totals(
        counts, group_cols, [desc(order)], ["positives", "negatives"], max_group_size
    )


def _positive_negative_pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _roc_auc() -> Column:
    positives_ranked_above = col("positives_so_far") - col("positives") / 2
    return try_divide(
        F.sum(col("negatives") * positives_ranked_above),
        _positive_negative_pair_count(),
    )
