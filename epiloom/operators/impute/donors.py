"""Nearest-neighbour imputation: fill a missing value with the mean of the nearest rows (donors) where it is observed.

Distance is Euclidean over the unscaled columns observed in both rows, scaled up to compensate for the
missing ones (Dixon 1979). Only observed values are used, never imputed ones.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from epiloom.domain import DISTRICT_COL, PANEL_KEY, WEEK_COL
from epiloom.primitives.arrays import columns_to_matrix
from epiloom.primitives.box_tree import squared_distances
from epiloom.primitives.columns import nan_as_null
from epiloom.primitives.similarity import find_nearest_candidates
from epiloom.primitives.skew import salted_join
from epiloom.runtime import get_target_parallelism

DONORS = 5

# Squared distances that agree to this many decimals are ties.
_TIE_DECIMALS = 6
# Long series are imputed in batches of cells, to cap the number of distances held in memory at once.
_DISTANCES_PER_BATCH = 1_000_000


def find_donors(
    panel: DataFrame, columns: Sequence[str], donors: int = DONORS
) -> DataFrame:
    """Return one row per missing cell with its ``column_name``, its ``donors`` from the whole panel, and their mean.

    For a cell with no eligible donor, ``imputed_value`` falls back to the column's global mean.
    """
    values = _cast_to_double(panel.select(*PANEL_KEY, *columns), columns)
    distance_cols = [
        when(F.abs(name) < math.inf, col(name)).otherwise(math.nan).alias(name)
        for name in columns
    ]
    missing_col_names = array(*[when(isnull(name), name) for name in columns])
    missing_cells = values.select(
        *PANEL_KEY,
        *distance_cols,
        posexplode(missing_col_names).alias("needs", "column_name"),
    )
    missing_cells = missing_cells.where(col("column_name").isNotNull())
    candidates = values.dropna("all", subset=columns).select(
        *distance_cols, struct(*PANEL_KEY).alias("candidate")
    )

    neighbours = find_nearest_candidates(missing_cells, candidates, columns, donors)
    donor_mean = aggregate(
        "nearest.value", lit(0.0), lambda total, value: total + value
    ) / array_size("nearest")
    column_means = values.agg(array(*map(avg, columns))).scalar()
    return salted_join(
        missing_cells, neighbours, [*columns, "needs"], PANEL_KEY, "left"
    ).select(
        *PANEL_KEY,
        "column_name",
        coalesce(donor_mean, get(column_means, "needs")).alias("imputed_value"),
        coalesce("nearest.candidate", array()).alias("donors"),
    )


def fill_from_similar_rows(
    panel: DataFrame, columns: Sequence[str], donors: int = DONORS
) -> DataFrame:
    """Cast ``columns`` to double and fill their missing values with the results of ``find_donors``."""
    pivot_exprs = [
        F.max(when(col("column_name") == name, col("imputed_value"))).alias(name)
        for name in columns
    ]
    imputed_values = (
        find_donors(panel, columns, donors)
        .groupBy(*PANEL_KEY)
        .agg(struct(*pivot_exprs).alias("_fills"))
    )
    filled_cols = {name: coalesce(name, col("_fills")[name]) for name in columns}
    return (
        _cast_to_double(panel, columns)
        .join(imputed_values, PANEL_KEY, "left")
        .withColumns(filled_cols)
        .select(*panel.columns)
    )


def fill_from_own_district(
    panel: DataFrame, columns: Sequence[str], donors: int = DONORS
) -> DataFrame:
    """Impute from the most similar weeks in the same district, falling back to the district mean.

    Ties go to the earlier week. A task holds one district's series at a time, bounded in size by the number of weeks.
    """

    def fill_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(WEEK_COL)
        original = columns_to_matrix(series.select(columns).columns)
        for name, values in zip(columns, _fill_from_nearest(original, donors).T):
            series = series.set_column(
                series.column_names.index(name),
                name,
                pa.array(values, from_pandas=True),
            )
        return series

    partitioned = _cast_to_double(panel, columns).repartition(
        get_target_parallelism(panel.sparkSession), DISTRICT_COL
    )
    return partitioned.groupBy(DISTRICT_COL).applyInArrow(
        fill_series, partitioned.schema
    )


def _cast_to_double(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    return nan_as_null(panel).withColumns(
        {name: col(name).cast("double") for name in columns}
    )


def _fill_from_nearest(original: np.ndarray, donors: int) -> np.ndarray:
    """Return a copy of the series with NaNs imputed, except in all-NaN columns."""
    observed_mask = ~np.isnan(original)
    filled = original.copy()
    missing_cells = np.argwhere(~observed_mask & observed_mask.any(axis=0))
    for batch in np.array_split(
        missing_cells, 1 + len(missing_cells) * len(original) // _DISTANCES_PER_BATCH
    ):
        rows, columns = batch.T
        filled[rows, columns] = _donor_means(original, rows, columns, donors)
    return filled


def _donor_means(
    original: np.ndarray, rows: np.ndarray, columns: np.ndarray, donors: int
) -> np.ndarray:
    """Return the donor mean for each given missing cell, or the column mean if no donor is at a finite distance."""
    candidate_values = original.T[columns]
    distances = squared_distances(original[rows, None], original).round(_TIE_DECIMALS)
    distances[np.isnan(candidate_values)] = np.inf
    donor_mask = np.zeros(distances.shape, bool)
    np.put_along_axis(
        donor_mask,
        np.argsort(distances, axis=1, kind="stable")[:, :donors],
        True,
        axis=1,
    )
    donor_mask &= np.isfinite(distances)
    donor_mask = np.where(
        donor_mask.any(axis=1, keepdims=True), donor_mask, ~np.isnan(candidate_values)
    )
    return np.mean(candidate_values, axis=1, where=donor_mask)
