"""Missing-value imputation for the panel. Observed values are never modified, even if they are invalid."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from epiloom.domain import require_one_of
from epiloom.operators.impute.carry import MAX_FORWARD_FILL_ROWS, carry_values
from epiloom.operators.impute.chained import fill_by_chained_regression
from epiloom.operators.impute.donors import (
    fill_from_own_district,
    fill_from_similar_rows,
)
from epiloom.primitives.columns import numeric_columns

IMPUTATION_METHODS = {
    "forward_fill": carry_values,
    "knn": fill_from_similar_rows,
    "knn_by_district": fill_from_own_district,
    "mice": fill_by_chained_regression,
    "bayesian_mice": partial(fill_by_chained_regression, bayesian=True),
}


def impute(
    panel: DataFrame,
    method: str = "forward_fill",
    columns: Sequence[str] | None = None,
    max_gap_weeks: int = MAX_FORWARD_FILL_ROWS,
) -> DataFrame:
    """Impute ``columns``, by default all numeric ones. ``max_gap_weeks`` applies only to ``forward_fill``."""
    require_one_of("method", method, IMPUTATION_METHODS)
    options = {"max_rows": max_gap_weeks} if method == "forward_fill" else {}
    return IMPUTATION_METHODS[method](
        panel, list(columns or numeric_columns(panel)), **options
    )
