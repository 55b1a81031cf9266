"""Geographically weighted regression (Brunsdon, Fotheringham and Charlton 1996).

Each district's weekly rows are first aggregated into sums of products. A local fit is then built from the
distance-weighted sums of its nearest districts, so the panel is read once and rows are never replicated per neighbour.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    col,
    inline,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from epiloom.domain import CASE_COLUMNS, DISEASES, DISTRICT_COL, require_one_of
from epiloom.functions.numeric import incidence_per_100k, z_score
from epiloom.models.design import mask_out_of_range
from epiloom.primitives.arrays import lists_to_matrix, matrix_to_lists
from epiloom.primitives.similarity import find_nearest_candidates

PREDICTORS = (
    "temp_mean_c",
    "precip_mm",
    "humidity_pct",
    "forest_cover_pct",
    "agri_pct",
    "urban_pct",
)
NEIGHBOURS = 30

# Land use is almost constant in some neighbourhoods. A small ridge penalty keeps its coefficients near 0 there.
_RIDGE_PENALTY = 1e-4
_CENTROID_COLUMNS = ["centroid_x_m", "centroid_y_m"]


def fit_local_regressions(
    panel: DataFrame,
    districts: DataFrame,
    disease: str = "dengue",
    predictors: Sequence[str] = PREDICTORS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Fit a local regression of log(1 + incidence per 100,000) per district, returning effects and ``local_r2``.

    Predictors are standardised over the whole panel, so effects are comparable across districts and predictors.
    Weights decay with distance according to a bisquare kernel. The bandwidth is adaptive: it extends just beyond
    the farthest of the ``neighbours`` nearest districts that have weeks with complete, in-range data.
    """
    require_one_of("disease", disease, DISEASES)
    sums_df = _sums_of_products(
        panel.join(districts, DISTRICT_COL, "left_semi"), disease, predictors
    )
    product_cols = sums_df.columns[1:]
    candidates_df = districts.join(sums_df, DISTRICT_COL, "left_semi").select(
        *_CENTROID_COLUMNS, struct(DISTRICT_COL).alias("candidate")
    )
    nearest_df = find_nearest_candidates(
        districts.withColumn("needs", lit(0)),
        candidates_df,
        _CENTROID_COLUMNS,
        neighbours,
    )

    weight = (1 - col("squared") / col("bandwidth") ** 2) ** 2
    local_fits_df = (
        nearest_df.withColumn(
            "bandwidth", sqrt(array_max("nearest.squared")) * 1.001 + 1.0
        )
        .select(*_CENTROID_COLUMNS, "bandwidth", inline("nearest"))
        .withColumn(DISTRICT_COL, col("candidate")[DISTRICT_COL])
        .join(sums_df, DISTRICT_COL)
        .groupBy(*_CENTROID_COLUMNS, "bandwidth")
        .agg(
            F.sum(product_cols[0]).cast("long").alias("n_samples"),
            array(*[F.sum(weight * col(name)) for name in product_cols]).alias(
                "moments"
            ),
        )
        .withColumn("fit", _solve_regressions(col("moments"), len(predictors) + 2))
    )
    result_cols = ["intercept", *(f"{name}_effect" for name in predictors), "local_r2"]
    return districts.join(local_fits_df, _CENTROID_COLUMNS, "left").select(
        DISTRICT_COL,
        (col("bandwidth") / 1000).alias("bandwidth_km"),
        "n_samples",
        *[col("fit")[index].alias(name) for index, name in enumerate(result_cols)],
    )


def _sums_of_products(
    panel: DataFrame, disease: str, predictors: Sequence[str]
) -> DataFrame:
    """Sum the upper triangle of the outer product of (1, predictors, response) over each district's weeks."""
    response = log1p(
        incidence_per_100k(mask_out_of_range(CASE_COLUMNS[disease]), "population")
    )
    valid_df = panel.select(
        DISTRICT_COL,
        *[mask_out_of_range(name).alias(name) for name in predictors],
        response.alias("y"),
    ).dropna()
    stats_subquery = valid_df.agg(
        array(*[array(avg(name), stddev_pop(name)) for name in predictors])
    ).scalar()
    stats = col("scales")
    standardised = {
        name: z_score(col(name), stats[index][0], stats[index][1])
        for index, name in enumerate(predictors)
    }
    terms = [lit(1.0), *map(col, predictors), col("y")]
    products = [
        F.sum(terms[i] * terms[j]).alias(f"product_{i}_{j}")
        for i, j in zip(*np.triu_indices(len(terms)))
    ]
    return (
        valid_df.withColumn("scales", stats_subquery)
        .withColumns(standardised)
        .groupBy(DISTRICT_COL)
        .agg(*products)
    )


def _solve_regressions(upper_triangles: Column, matrix_size: int) -> Column:
    """Return an array column with each row's intercept, slopes and R-squared."""

    @arrow_udf("array<double>")
    def solve(packed_moments: pa.Array) -> pa.Array:
        rows, cols = np.triu_indices(matrix_size)
        moments = np.empty((len(packed_moments), matrix_size, matrix_size))
        moments[:, rows, cols] = moments[:, cols, rows] = lists_to_matrix(
            packed_moments, len(rows)
        )
        return matrix_to_lists(_least_squares(moments))

    return solve(upper_triangles)


def _least_squares(moments: np.ndarray) -> np.ndarray:
    """Solve a batch of regressions, each given by the weighted sums of products of (1, predictors, response)."""
    total_weight = moments[:, :1, :1]
    means = moments[:, 0, 1:] / total_weight[:, 0]
    covariance = (
        moments[:, 1:, 1:] / total_weight - means[:, :, None] * means[:, None, :]
    )
    cov_xx = covariance[:, :-1, :-1]
    cov_xy = covariance[:, :-1, -1:]
    var_y = covariance[:, -1, -1]

    slopes = np.linalg.solve(cov_xx + _RIDGE_PENALTY * np.eye(cov_xx.shape[1]), cov_xy)
    intercept = means[:, -1] - (slopes[:, :, 0] * means[:, :-1]).sum(axis=1)
    explained_var = (slopes * (2 * cov_xy - cov_xx @ slopes)).sum(axis=(1, 2))
    return np.column_stack(
        [
            intercept,
            slopes[:, :, 0],
            explained_var / np.where(var_y > 1e-12, var_y, np.nan),
        ]
    )
