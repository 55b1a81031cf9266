"""Habitat suitability for disease vectors, using boosted trees to separate presence cells from background cells.

This is a presence-background model (Elith et al. 2008). Its output ranks cells and is not a probability of
presence, since most cells have never been surveyed. Sightings are undated, so they count in every season,
and seasonal differences come from the weather and vegetation covariates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    covar_pop,
    explode,
    floor,
    get,
    inline,
    lit,
    month,
    percentile_approx,
    rank,
    size,
    stddev_pop,
    try_divide,
    when,
)

from epiloom.domain import (
    CELL_SIZE_M,
    DISTRICT_COL,
    LAND_COVER_CODES,
    PHYSICAL_RANGES,
    RASTER_MEASURES,
)
from epiloom.functions.geometry import flatten_vertices
from epiloom.functions.numeric import null_if_out_of_range
from epiloom.models.boosting import (
    TreeSettings,
    add_held_out_scores,
    fit_booster,
    fit_per_fold,
)
from epiloom.models.training_set import build_training_set
from epiloom.operators.folds import FOLDS, add_spatial_folds
from epiloom.operators.metrics import ranking_metrics
from epiloom.operators.raster.blocks import georeferenced_cells
from epiloom.operators.raster.rasterise import district_grid_cells
from epiloom.operators.raster.scenes import current_issues
from epiloom.operators.raster.warp import WarpSettings, warp_headers, warp_tiles
from epiloom.operators.spatial.boundaries import reproject_geometries
from epiloom.runtime import materialise, run_in_parallel

SEASONS = ("DJF", "MAM", "JJA", "SON")
SEASONAL_VARIABLES = ("temp_mean_c", "lst_day_c", "precip_mm", "ndvi_16d")
COVARIATES = (*SEASONAL_VARIABLES, "elevation_m", *LAND_COVER_CODES)

_CELL_KEY = ["grid_col", "grid_row"]
_BOYCE_CLASSES = 10
# Lower than any valid covariate value, so that trees can distinguish missing values from 0 °C or sea level.
_MISSING_SENTINEL = -100_000.0


def build_habitat_cells(
    headers_df: DataFrame,
    tiles_df: DataFrame,
    districts_df: DataFrame,
    features_df: DataFrame,
) -> DataFrame:
    """Return the covariates and ``sightings`` count of each 1 km land cell, for every season that has scenes."""
    headers_df = materialise(current_issues(headers_df))
    value = col("value")
    variable = col("variable")
    scenes_df = headers_df.filter(
        variable.isin(*SEASONAL_VARIABLES) & col("obs_date").isNotNull()
    )
    means = [
        avg(
            when(
                variable == name,
                null_if_out_of_range(value, *PHYSICAL_RANGES[RASTER_MEASURES[name]]),
            )
        ).alias(name)
        for name in SEASONAL_VARIABLES
    ]
    seasonal_df = (
        _resample_to_common_grid(scenes_df, tiles_df, "bilinear")
        .groupBy(*_CELL_KEY, "season")
        .agg(*means)
    )

    land_cover = when(variable == "land_cover", value)
    cover_fractions = [
        avg((land_cover == code).cast("int")).alias(name)
        for name, code in LAND_COVER_CODES.items()
    ]
    terrain_df = (
        _resample_to_common_grid(
            headers_df.filter(variable.isin("elevation_m", "land_cover")),
            tiles_df,
            "nearest",
        )
        .groupBy(*_CELL_KEY)
        .agg(
            avg(when(variable == "elevation_m", value)).alias("elevation_m"),
            *cover_fractions,
        )
    )
    seasons = scenes_df.agg(collect_set(_season())).scalar()
    return (
        district_grid_cells(districts_df)
        .join(terrain_df, _CELL_KEY, "left")
        .join(_count_sightings(features_df), _CELL_KEY, "left")
        .withColumn("season", seasons)
        .withColumn("season", explode("season"))
        .join(seasonal_df, [*_CELL_KEY, "season"], "left")
        .fillna({"sightings": 0})
    )


def predict_suitability(
    cells_df: DataFrame,
    districts_df: DataFrame,
    settings: TreeSettings,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Predict ``suitability`` with a model fitted on all cells, and ``held_out_suitability`` by spatial cross-validation."""
    filled_df = materialise(cells_df.fillna(_MISSING_SENTINEL, list(COVARIATES)))
    samples_df = add_spatial_folds(filled_df, districts_df, n_folds).withColumn(
        "label", (col("sightings") > 0).cast("int")
    )
    training_set = build_training_set(
        samples_df,
        COVARIATES,
        fold=col("fold"),
        folds=n_folds,
        keys=["season", *_CELL_KEY],
    )
    fold_boosters, booster = run_in_parallel(
        cells_df.sparkSession,
        lambda: fit_per_fold(training_set, settings),
        lambda: fit_booster(training_set, settings),
    )
    return booster.add_score(
        add_held_out_scores(samples_df, fold_boosters), "suitability"
    ).select(
        "season",
        *_CELL_KEY,
        DISTRICT_COL,
        "sightings",
        "suitability",
        col("score").alias("held_out_suitability"),
    )


def evaluate_suitability(suitability_df: DataFrame) -> DataFrame:
    """Compute the held-out ROC AUC and Boyce index for each season.

    The Boyce index is the rank correlation between equal-frequency suitability classes and their density of
    sightings (Boyce et al. 2002).
    """
    score = col("score")
    samples_df = suitability_df.select(
        "season",
        col("held_out_suitability").alias("score"),
        (col("sightings") > 0).cast("int").alias("label"),
    )
    # The broadcast and the windows stay small: there are only four seasons, each with a bounded number of classes.
    cuts = percentile_approx(
        score, [step / _BOYCE_CLASSES for step in range(1, _BOYCE_CLASSES)]
    )
    with_cuts_df = samples_df.join(
        broadcast(samples_df.groupBy("season").agg(cuts.alias("cuts"))), "season"
    )
    class_groups = with_cuts_df.groupBy(
        "season", size(F.filter("cuts", lambda cut: cut < score)).alias("class")
    )

    def average_rank(col_name: str) -> Column:
        window = Window.partitionBy("season").orderBy(col_name)
        return ((rank().over(window) + count("*").over(window)) / 2).alias(col_name)

    ranks_df = class_groups.agg(avg("label").alias("density")).select(
        "season", average_rank("class"), average_rank("density")
    )
    stddev_product = stddev_pop("class") * stddev_pop("density")
    boyce_df = ranks_df.groupBy("season").agg(
        try_divide(covar_pop("class", "density"), stddev_product).alias("boyce_index")
    )
    metrics_df = ranking_metrics(samples_df, ["season"]).select(
        "season", "n_samples", "n_positive", "auc_roc"
    )
    return metrics_df.join(boyce_df, "season")


def _season() -> Column:
    return get(lit(list(SEASONS)), (month("obs_date") % 12 / 3).cast("int"))


def _grid_cell() -> list[Column]:
    return [
        floor(col(axis) / CELL_SIZE_M).cast("int").alias(name)
        for axis, name in zip("xy", _CELL_KEY)
    ]


def _resample_to_common_grid(
    headers_df: DataFrame, tiles_df: DataFrame, resampling: str
) -> DataFrame:
    warp_settings = WarpSettings(resampling=resampling, aligned=True)
    warped_headers_df = warp_headers(headers_df, warp_settings).withColumn(
        "season", _season()
    )
    warped_tiles_df = warp_tiles(
        headers_df, tiles_df.filter(col("band") == 1), warp_settings
    )
    cells_df = georeferenced_cells(
        warped_headers_df, warped_tiles_df, resent=False, keep=["variable", "season"]
    )
    return cells_df.select(*_grid_cell(), "variable", "season", "value").dropna(
        subset="value"
    )


def _count_sightings(features_df: DataFrame) -> DataFrame:
    is_sighting = (col("layer") == "vector_occurrence") & (
        col("geometry_type") == "Point"
    )
    sightings_df = reproject_geometries(features_df.filter(is_sighting))
    return (
        sightings_df.select(inline(flatten_vertices("geometry")))
        .groupBy(*_grid_cell())
        .agg(count("*").alias("sightings"))
    )
