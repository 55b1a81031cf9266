"""Neighbourhood statistics of weekly case counts: spatial lag, local Moran's I and its permutation test.

Weeks are processed independently. Every district with a boundary is included in every week, with 0 cases if its
count is null or its row is missing. Panel rows with no matching boundary are kept, with nulls in the new columns.
See Anselin 1995, "Local indicators of spatial association".
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from epiloom.domain import DISTRICT_COL, PANEL_KEY, SEED, WEEK_COL
from epiloom.operators.spatial.contiguity import count_neighbours, find_neighbour_pairs
from epiloom.primitives.columns import nan_as_null
from epiloom.runtime import materialise

PERMUTATIONS = 99
SIGNIFICANCE_LEVEL = 0.05

# Target number of districts per task. A task holds one simulated sum per district and permutation in memory.
DISTRICTS_PER_TASK = 50_000


def add_spatial_lags(
    panel: DataFrame, districts: DataFrame, columns: Sequence[str], rule: str = "queen"
) -> DataFrame:
    """Add ``neighbours`` and each ``<column>_spatial_lag``, the weekly mean over neighbours (0 for islands)."""
    lags = [_neighbour_mean(name).alias(f"{name}_spatial_lag") for name in columns]
    return _with_neighbour_sums(panel, districts, columns, rule).select(
        *panel.columns, "neighbours", *lags
    )


def add_local_moran(
    panel: DataFrame,
    districts: DataFrame,
    column: str = "dengue_cases",
    rule: str = "queen",
) -> DataFrame:
    """Add ``moran_local_i``, ``moran_quadrant`` and the columns from ``add_spatial_lags``.

    Quadrants are 1 (high-high), 2 (low-high), 3 (low-low) and 4 (high-low). Both Moran columns are null in
    weeks where all districts have the same value.
    """
    return _compute_local_moran(
        _with_neighbour_sums(panel, districts, [column], rule), panel, districts, column
    )


def compute_hotspot_statistics(
    panel: DataFrame,
    districts: DataFrame,
    column: str = "dengue_cases",
    rule: str = "queen",
) -> DataFrame:
    """Compute the spatial lag, local Moran's I and its significance per panel key, aggregating neighbours once."""
    counts = panel.select(*PANEL_KEY, column)
    sums = materialise(_with_neighbour_sums(counts, districts, [column], rule))
    counts = sums.select(*counts.columns)
    test_results = _run_permutation_test(
        sums, counts, districts, column, PERMUTATIONS, SEED, DISTRICTS_PER_TASK
    )
    statistics = _compute_local_moran(sums, counts, districts, column).join(
        test_results, PANEL_KEY, "left"
    )
    return statistics.drop(column, "neighbours", "p_value")


def _compute_local_moran(
    sums: DataFrame, panel: DataFrame, districts: DataFrame, column: str
) -> DataFrame:
    n, total = col("_districts"), col("_total")
    # Scale deviations from the mean by n. For counts they remain integers, so their signs are exact.
    focal_dev = n * coalesce(column, lit(0)) - total
    lag_dev = n * col(f"_sum_{column}") - col("neighbours") * total
    local_i = (
        (n - 1)
        * (focal_dev / n)
        * (lag_dev / n / greatest("neighbours", lit(1)))
        / col("_squares")
    )
    quadrant = when(focal_dev > 0, when(lag_dev > 0, 1).otherwise(4)).otherwise(
        when(lag_dev > 0, 2).otherwise(3)
    )
    is_defined = col("neighbours").isNotNull() & (col("_squares") > 0)
    return sums.join(
        _weekly_moments(panel, districts, column), WEEK_COL, "left"
    ).select(
        *panel.columns,
        "neighbours",
        _neighbour_mean(column).alias(f"{column}_spatial_lag"),
        when(is_defined, local_i).alias("moran_local_i"),
        when(is_defined, quadrant).alias("moran_quadrant"),
    )


def moran_permutation_test(
    panel: DataFrame,
    districts: DataFrame,
    column: str = "dengue_cases",
    rule: str = "queen",
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
    districts_per_task: int = DISTRICTS_PER_TASK,
) -> DataFrame:
    """Compute ``p_value`` and ``moran_significant`` for each panel key whose district has a boundary.

    A district's neighbours are compared with random samples of the same number of other districts. Sampling needs
    only the week's histogram of counts, so each week is sharded and never has to fit in a single task.
    All shards of a week draw the same samples, so the shard count does not affect the result.
    ``p_value`` is null for islands and for districts whose value equals the weekly mean.
    """
    sums = _with_neighbour_sums(
        panel.select(*PANEL_KEY, column), districts, [column], rule
    )
    return _run_permutation_test(
        sums, panel, districts, column, permutations, seed, districts_per_task
    )


def _run_permutation_test(
    sums: DataFrame,
    panel: DataFrame,
    districts: DataFrame,
    column: str,
    permutations: int,
    seed: int,
    districts_per_task: int,
) -> DataFrame:
    district_count = districts.count()
    shard_count = max(1, math.ceil(district_count / districts_per_task))
    observed = sums.where(col("neighbours").isNotNull()).select(
        *PANEL_KEY,
        pmod(xxhash64(DISTRICT_COL), lit(shard_count)).cast("int").alias("share"),
        coalesce(column, lit(0)).alias("value"),
        col(f"_sum_{column}").alias("neighbour_sum"),
        "neighbours",
    )
    histograms = (
        _known_district_values(panel, districts, column)
        .groupBy(col(WEEK_COL).alias("week"), "value")
        .count()
        .withColumn("share", explode(sequence(lit(0), lit(shard_count - 1))))
    )

    def compute_shard_p_values(
        key: tuple, shard: pa.Table, histogram: pa.Table
    ) -> pa.Table:
        rng = np.random.default_rng([seed, key[0].as_py().toordinal()])
        p_values = _permutation_p_values(
            shard, histogram, district_count, permutations, rng
        )
        return shard.select(PANEL_KEY).append_column(
            "p_value", pa.array(p_values, from_pandas=True)
        )

    test_results = (
        observed.groupBy(WEEK_COL, "share")
        .cogroup(histograms.groupBy("week", "share"))
        .applyInArrow(
            compute_shard_p_values,
            f"{DISTRICT_COL} string, {WEEK_COL} date, p_value double",
        )
    )
    return test_results.withColumn(
        "moran_significant", when(col("p_value") < SIGNIFICANCE_LEVEL, 1).otherwise(0)
    )


def _with_neighbour_sums(
    panel: DataFrame, districts: DataFrame, columns: Sequence[str], rule: str
) -> DataFrame:
    panel = nan_as_null(panel)
    pairs = materialise(find_neighbour_pairs(districts, rule))
    sums = (
        panel.select(col(DISTRICT_COL).alias("dst"), WEEK_COL, *columns)
        .join(pairs.hint("shuffle_hash"), "dst")
        .groupBy(col("src").alias(DISTRICT_COL), WEEK_COL)
        .agg(*[F.sum(name).alias(f"_sum_{name}") for name in columns])
    )
    return (
        panel.join(count_neighbours(districts, pairs), DISTRICT_COL, "left")
        .join(sums, PANEL_KEY, "left")
        .fillna(0, [f"_sum_{name}" for name in columns])
    )


def _neighbour_mean(column: str) -> Column:
    return when(col("neighbours") == 0, 0.0).otherwise(
        try_divide(f"_sum_{column}", "neighbours")
    )


def _known_district_values(
    panel: DataFrame, districts: DataFrame, column: str
) -> DataFrame:
    matched = nan_as_null(panel).join(districts, DISTRICT_COL, "left_semi")
    return matched.select(WEEK_COL, coalesce(column, lit(0)).alias("value"))


def _weekly_moments(panel: DataFrame, districts: DataFrame, column: str) -> DataFrame:
    """Compute each week's total and sum of squared deviations. One row per week is small enough to broadcast."""
    n = col("_districts")
    n_present = col("present")
    # Districts without a row form a second, all-zero group, which adds a between-group sum of squares.
    ss_between = (col("_total") / n_present) ** 2 * (n_present / n) * (n - n_present)
    moments = (
        _known_district_values(panel, districts, column)
        .groupBy(WEEK_COL)
        .agg(
            count("*").alias("present"),
            F.sum("value").alias("_total"),
            var_pop("value").alias("variance"),
        )
        .withColumn("_districts", districts.agg(count("*")).scalar())
        .select(
            WEEK_COL,
            "_districts",
            "_total",
            (n_present * col("variance") + ss_between).alias("_squares"),
        )
    )
    return broadcast(moments)


def _permutation_p_values(
    shard: pa.Table,
    histogram: pa.Table,
    district_count: int,
    permutations: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute p-values by ranking the week's districts by value and sampling ranks, shared across all rows.

    Tied districts are interchangeable, so each row takes the minimum rank of its value. If a sample contains
    the row's own rank, that draw is replaced with the next draw of the same permutation.
    """
    focal, neighbours, observed = (
        shard[name].to_numpy() for name in ("value", "neighbours", "neighbour_sum")
    )
    reported_counts = histogram["count"].to_numpy()
    values, bins = np.unique(
        np.append(histogram["value"].to_numpy(), 0), return_inverse=True
    )
    counts = np.bincount(
        bins, np.append(reported_counts, district_count - reported_counts.sum())
    ).astype(np.int64)
    min_ranks = np.cumsum(counts) - counts

    # Sample without replacement one draw at a time, so earlier draws do not depend on how many this shard needs.
    draw_count = neighbours.max(initial=0) + 1
    ranks = np.empty((draw_count, permutations), np.int64)
    for draw_idx in range(draw_count):
        pending = np.arange(permutations)
        while len(pending):
            ranks[draw_idx, pending] = rng.integers(district_count, size=len(pending))
            pending = pending[
                (ranks[:draw_idx, pending] == ranks[draw_idx, pending]).any(axis=0)
            ]
    sampled_bins = np.searchsorted(min_ranks, ranks, side="right") - 1
    prefix_sums = np.vstack(
        [np.zeros(permutations, values.dtype), np.cumsum(values[sampled_bins], axis=0)]
    )

    self_draw_idx = np.full((len(values), permutations), draw_count, np.int32)
    draw_idx, perm_idx = np.nonzero(ranks == min_ranks[sampled_bins])
    self_draw_idx[sampled_bins[draw_idx, perm_idx], perm_idx] = draw_idx
    includes_self = self_draw_idx[np.searchsorted(values, focal)] < neighbours[:, None]
    simulated = np.where(
        includes_self,
        prefix_sums[neighbours + 1] - focal[:, None],
        prefix_sums[neighbours],
    )

    deviation_sign = np.sign(focal * district_count - values @ counts)
    extreme_count = np.count_nonzero(
        (simulated - observed[:, None]) * deviation_sign[:, None] >= 0, axis=1
    )
    p_values = (np.minimum(extreme_count, permutations - extreme_count) + 1) / (
        permutations + 1
    )
    return np.where((deviation_sign != 0) & (neighbours > 0), p_values, np.nan)
