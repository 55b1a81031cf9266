"""Imputation by chained regressions (van Buuren and Groothuis-Oudshoorn 2011).

Missing values are initialised to the column mean. In every sweep, each column is regressed on the others and its
missing values are replaced by the predictions. The regression is ordinary least squares or Bayesian ridge, which
estimates the regularisation strength from the data and so handles many, nearly collinear columns.

Every step is linear, so rows with the same missingness pattern are all updated by one linear map. The regressions
can therefore be fitted on the second moments of each pattern instead of on the rows. The table is scanned a
few times rather than once per regression, and is never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
)

from epiloom.primitives.arrays import (
    columns_to_matrix,
    lists_to_matrix,
    matrix_to_lists,
)
from epiloom.primitives.columns import nan_as_null
from epiloom.primitives.reductions import aggregate_vectors
from epiloom.runtime import cached

MAX_SWEEPS = 10
# Sweeps have converged once every row changes by less than this fraction of the table's largest absolute value.
TOLERANCE = 1e-3

# Pattern moments are collected to the driver if they total at most this many values, and stay distributed otherwise.
MAX_COLLECTED_MOMENTS = 16_000_000
# About this many regressions, in whole sweeps, are fitted between convergence checks, each of which scans the rows.
STEPS_PER_PASS = 50

# Bayesian ridge: the shape and rate of the vague gamma priors on both precisions, and the stopping criteria.
GAMMA_PRIOR = 1e-6
MAX_REFITS = 300
WEIGHT_TOLERANCE = 1e-3

# Maps a second-moment matrix (intercept term last) and a target column index to regression weights.
Regression = Callable[[np.ndarray, int], np.ndarray]


class _ImputationStep(NamedTuple):
    """Imputes a column as the dot product of ``weights`` and the centred row, with a trailing 1 for the intercept."""

    column: int
    weights: np.ndarray


def fill_by_chained_regression(
    panel: DataFrame,
    columns: Sequence[str],
    max_sweeps: int = MAX_SWEEPS,
    tolerance: float = TOLERANCE,
    max_collected_moments: int = MAX_COLLECTED_MOMENTS,
    bayesian: bool = False,
) -> DataFrame:
    """Cast ``columns`` to double and impute their missing values. All-null columns stay null."""
    panel = nan_as_null(panel).withColumns(
        {name: col(name).cast("double") for name in columns}
    )
    summary = _summarise_columns(panel, columns)
    names = list(summary)
    cols_to_impute = sorted(
        (name for name in names if summary[name].gaps),
        key=lambda name: summary[name].gaps,
    )
    if not cols_to_impute:
        return panel

    centred_cols = [(col(name) - summary[name].mean).alias(name) for name in names]
    order = [names.index(name) for name in cols_to_impute]
    incomplete_rows = panel.select(*centred_cols).filter(
        array_contains(array(*map(isnull, names)), True)
    )
    abs_tolerance = tolerance * max(row.size for row in summary.values())
    with cached(_pattern_moments(panel.select(*centred_cols))) as patterns:
        get_moments = _make_moment_provider(
            patterns, len(names) + 1, max_collected_moments
        )
        regressions = _fit_steps(
            get_moments, order, _bayesian_ridge if bayesian else _least_squares
        )
        steps = _run_until_converged(
            regressions, incomplete_rows, len(order), max_sweeps, abs_tolerance
        )
    filled_cols = {
        name: coalesce(name, col("_fills")[i] + summary[name].mean)
        for i, name in enumerate(names)
    }
    return (
        panel.withColumn("_fills", _impute_values(centred_cols, steps))
        .withColumns(filled_cols)
        .drop("_fills")
    )


def _summarise_columns(panel: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return each non-empty column's null count (``gaps``), ``mean`` and maximum absolute value (``size``)."""
    agg_exprs = [
        struct(
            count_if(isnull(name)).alias("gaps"),
            avg(name).alias("mean"),
            F.max(F.abs(name)).alias("size"),
        )
        for name in columns
    ]
    return {
        name: row
        for name, row in zip(columns, panel.agg(*agg_exprs).first())
        if row.mean is not None
    }


def _fit_steps(
    get_moments: Callable, order: Sequence[int], fit_regression: Regression
) -> Iterator[_ImputationStep]:
    """Cycle through the columns indefinitely, fitting each regression on the values updated by the previous steps."""
    steps = []
    for column in cycle(order):
        steps.append(
            _ImputationStep(column, fit_regression(get_moments(steps, column), column))
        )
        yield steps[-1]


def _run_until_converged(
    regressions: Iterator[_ImputationStep],
    incomplete_rows: DataFrame,
    steps_per_sweep: int,
    max_sweeps: int,
    abs_tolerance: float,
) -> list[_ImputationStep]:
    """Return the steps up to convergence or ``max_sweeps``. Convergence is checked per row, which requires a scan."""
    steps = []
    sweeps_per_pass = max(1, STEPS_PER_PASS // steps_per_sweep)
    for sweeps_done in range(0, max_sweeps, sweeps_per_pass):
        steps += islice(
            regressions,
            min(sweeps_per_pass, max_sweeps - sweeps_done) * steps_per_sweep,
        )
        converged = (
            _max_change_per_sweep(incomplete_rows, steps, steps_per_sweep)
            < abs_tolerance
        )
        if converged.any():
            return steps[: (int(converged.argmax()) + 1) * steps_per_sweep]
    return steps


def _initialise_values(columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-filled matrix of centred values with a trailing intercept column, and its missing-value mask."""
    values = np.column_stack([columns_to_matrix(columns), np.ones(len(columns[0]))])
    missing_mask = np.isnan(values)
    return np.where(missing_mask, 0.0, values), missing_mask


def _apply_steps(
    steps: Sequence[_ImputationStep], values: np.ndarray, missing_mask: np.ndarray
) -> None:
    """Apply the imputation steps to ``values`` in place."""
    missing_rows = [np.flatnonzero(column_mask) for column_mask in missing_mask.T]
    for column, weights in steps:
        values[missing_rows[column], column] = values[missing_rows[column]] @ weights


def _pattern_moments(centred_df: DataFrame) -> DataFrame:
    """Sum the pairwise products of the initial values per missingness pattern, as a flattened symmetric matrix."""
    terms = [*(coalesce(name, lit(0.0)) for name in centred_df.columns), lit(1.0)]
    indices = range(len(terms))
    sums = {
        (i, j): F.sum(terms[i] * terms[j]) for i in indices for j in indices if i <= j
    }
    null_flags = [isnull(name).alias(f"{name}_gap") for name in centred_df.columns]
    moments = array(*[sums[min(i, j), max(i, j)] for i in indices for j in indices])
    grouped = centred_df.groupBy(*null_flags).agg(moments.alias("moments"))
    return grouped.select(
        array(*grouped.columns[:-1], lit(False)).alias("gaps"), "moments"
    )


class _PatternMoments:
    """Second moments for a batch of missingness patterns, updated as if each step were applied to their rows."""

    def __init__(self, patterns: pa.RecordBatch, width: int):
        self.gaps = lists_to_matrix(patterns["gaps"], width)
        self.moments = (
            lists_to_matrix(patterns["moments"], width**2)
            .reshape(-1, width, width)
            .copy()
        )
        self.steps_done = 0

    def after(self, steps: Sequence[_ImputationStep], target_column: int) -> np.ndarray:
        """Apply any newly appended steps, and return the moments of all rows where ``target_column`` is observed."""
        for column, weights in steps[self.steps_done :]:
            affected_patterns = np.flatnonzero(self.gaps[:, column])
            products = self.moments[affected_patterns] @ weights
            products[:, column] = products @ weights
            self.moments[affected_patterns, column, :] = self.moments[
                affected_patterns, :, column
            ] = products
        self.steps_done = len(steps)
        return np.tensordot(~self.gaps[:, target_column], self.moments, axes=1)


def _make_moment_provider(
    patterns: DataFrame, width: int, max_collected: int
) -> Callable[[list[_ImputationStep], int], np.ndarray]:
    """Build a function that returns the second moments, after the given steps, of rows where a column is observed."""
    if patterns.count() * width**2 <= max_collected:
        collected = [
            _PatternMoments(batch, width) for batch in patterns.toArrow().to_batches()
        ]
        return lambda steps, column: sum(
            batch_moments.after(steps, column) for batch_moments in collected
        )

    def compute_distributed_moments(
        steps: list[_ImputationStep], column: int
    ) -> np.ndarray:
        def compute_partial_sums(batches):
            return (
                _PatternMoments(batch, width).after(steps, column).ravel()
                for batch in batches
            )

        return aggregate_vectors(patterns, compute_partial_sums, F.sum).reshape(
            width, width
        )

    return compute_distributed_moments


def _least_squares(moments: np.ndarray, column: int) -> np.ndarray:
    """Solve the normal equations, scaled so that the solver does not mistake small magnitudes for collinearity."""
    predictor_mask = np.arange(len(moments)) != column
    scale = np.sqrt(np.where(np.diag(moments) > 0, np.diag(moments), 1.0))[
        predictor_mask
    ]
    scaled = moments[np.ix_(predictor_mask, predictor_mask)] / np.outer(scale, scale)
    weights = np.zeros(len(moments))
    weights[predictor_mask] = (
        np.linalg.lstsq(scaled, moments[predictor_mask, column] / scale, rcond=1e-12)[0]
        / scale
    )
    return weights


def _bayesian_ridge(moments: np.ndarray, column: int) -> np.ndarray:
    """Fit a ridge regression on unscaled columns, with the penalty that maximises the evidence (MacKay 1992).

    The penalty is the ratio of the weight precision to the noise precision, which are estimated alternately with the
    weights. A square root of the centred moments replaces the data matrix: it has the same sums of squares, and stays
    accurate even when columns such as population and a vegetation index differ by many orders of magnitude.
    """
    num_rows, sums = moments[-1, -1], moments[-1, :-1]
    centred_moments = moments[:-1, :-1] - np.outer(sums, sums) / num_rows
    scale = np.sqrt(np.maximum(np.diag(centred_moments), 0.0))
    divisor = np.where(scale > 0, scale, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        centred_moments / np.outer(divisor, divisor)
    )
    moments_sqrt = (
        np.sqrt(np.maximum(eigenvalues, 0.0))[:, None] * eigenvectors.T * scale
    )
    predictors = np.delete(moments_sqrt, column, axis=1)
    target = moments_sqrt[:, column]
    u, singular_values, vh = np.linalg.svd(predictors, full_matrices=False)

    def solve_ridge(penalty: float) -> np.ndarray:
        return (target @ u * singular_values / (singular_values**2 + penalty)) @ vh

    penalty = target @ target / num_rows + np.finfo(float).eps
    weights = solve_ridge(penalty)
    for _ in range(MAX_REFITS):
        effective_dof = np.sum(singular_values**2 / (singular_values**2 + penalty))
        weight_precision = (effective_dof + 2 * GAMMA_PRIOR) / (
            weights @ weights + 2 * GAMMA_PRIOR
        )
        noise_precision = (num_rows - effective_dof + 2 * GAMMA_PRIOR) / (
            np.sum((target - predictors @ weights) ** 2) + 2 * GAMMA_PRIOR
        )
        penalty, previous_weights = weight_precision / noise_precision, weights
        weights = solve_ridge(penalty)
        if np.abs(weights - previous_weights).sum() < WEIGHT_TOLERANCE:
            break
    weights = np.insert(weights, column, 0.0)
    return np.append(weights, (sums[column] - weights @ sums) / num_rows)


def _max_change_per_sweep(
    incomplete_rows: DataFrame, steps: Sequence[_ImputationStep], steps_per_sweep: int
) -> np.ndarray:
    """Return the largest change (L1 norm) that each sweep makes to any row."""

    def compute_batch_changes(batch: pa.RecordBatch) -> np.ndarray:
        values, missing_mask = _initialise_values(batch.columns)
        changes = []
        for start in range(0, len(steps), steps_per_sweep):
            previous_values = values.copy()
            _apply_steps(steps[start : start + steps_per_sweep], values, missing_mask)
            changes.append(
                np.abs(values - previous_values).sum(axis=1).max(initial=0.0)
            )
        return np.array(changes)

    return aggregate_vectors(
        incomplete_rows, lambda batches: map(compute_batch_changes, batches), F.max
    )


def _impute_values(
    centred_cols: Sequence[Column], steps: Sequence[_ImputationStep]
) -> Column:
    """Return an array column of each row's centred values after applying the steps."""

    @arrow_udf("array<double>")
    def impute_batch(*columns: pa.Array) -> pa.Array:
        values, missing_mask = _initialise_values(columns)
        _apply_steps(steps, values, missing_mask)
        return matrix_to_lists(values)

    return impute_batch(*centred_cols)
