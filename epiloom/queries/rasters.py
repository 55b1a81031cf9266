"""Raster cell extraction, reprojection to the analysis grid, and zonal statistics by district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiloom.domain import DAILY_VARIABLES
from epiloom.operators.raster.blocks import georeferenced_cells
from epiloom.operators.raster.scenes import (
    current_issues,
    replace_cloudy_cells,
    weekly_district_series,
    weekly_vegetation_index,
    weekly_water_area,
)
from epiloom.operators.raster.warp import WarpSettings, warp_headers, warp_tiles
from epiloom.operators.raster.zonal import (
    class_shares,
    median_terrain,
    summarise_zones,
    zone_distributions,
)
from epiloom.plans.panel_build import warp_current_issues
from epiloom.plans.raster_etl import run_raster_etl, warp_pending
from epiloom.runtime import materialise, new_work_dir
from epiloom.sources.tables import read_table


def raster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored raster cell with its centre coordinates.

    One row per raster, band and cell, in the raster's native coordinate system. NoData cells have a null value. Use
    this format to join or inspect rasters with plain SQL.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    return georeferenced_cells(headers, tiles)


def zonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion, min, max and count of each raster by district, without resampling.

    One row per raster and district containing a cell centre of its grid, for band 1. A district whose cells are all
    NoData or missing has a count of 0, which distinguishes it from a district outside the raster extent.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    return summarise_zones(headers, tiles, districts)


def zonal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, range, median, 90th percentile, majority, minority and variety of each raster by district.

    One row per raster and district with a valid cell in band 1. Percentiles are exact regardless of district
    size.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    return zone_distributions(headers, tiles, districts)


def land_cover_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's forest, farm, mining and urban percentages for each land-cover mosaic.

    Percentages are relative to the district's valid cells. Water and other land make up the remainder.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    return class_shares(headers, tiles, districts)


def terrain_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's median elevation and median slope.

    One row per district, aggregated over all elevation mosaics. Slope is in degrees, computed from each cell's four
    orthogonal neighbours.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    return median_terrain(headers, tiles, districts)


def cloud_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily vegetation index, falling back to the 16-day composite for cloudy cells.

    One row per stored cell. Cloud cover above 50% obscures the ground, so these cells use the latest composite that
    covers their date, or are null if there is none.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    return replace_cloudy_cells(headers, tiles)


def weekly_vegetation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the panel's vegetation index as each district's weekly mean of the scenes after ``cloud_fallback``."""
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    return weekly_vegetation_index(headers, tiles, districts)


def reproject_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject all rasters to the 1 km grid with bilinear resampling and return valid cells from the stored tiles.

    One row per raster, band and target cell. This makes sources with different resolutions comparable. For
    categorical data, use ``reproject_land_cover``.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    warped = warp_pending(headers, tiles, new_work_dir(spark, "warped"))
    return _get_valid_cells(warped.headers(), warped.tiles())


def reproject_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the land-cover mosaics to the 1 km grid and return each valid cell with the class at its centre.

    Nearest-neighbour resampling avoids interpolating between class codes.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    mosaics = headers.filter(col("variable") == "land_cover")
    warp_settings = WarpSettings(resampling="nearest")
    warped_tiles = warp_tiles(mosaics, tiles.filter(col("band") == 1), warp_settings)
    return _get_valid_cells(warp_headers(mosaics, warp_settings), warped_tiles).drop(
        "band"
    )


def raster_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district statistics for all warped rasters with their ISO weeks, as written by ``run_raster_etl``.

    One row per raster and district on its warped grid. The job also writes the warped rasters, and reports sparse
    or out-of-range statistics without dropping them.
    """
    work_dir = new_work_dir(spark, "raster-etl")
    return run_raster_etl(
        spark, data_dir, f"{work_dir}/warped", f"{work_dir}/statistics"
    )


def raster_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily scenes into weekly rainfall and temperature by district.

    One row per district, variable and week. Only the latest version of each scene is used, and cells are pooled when
    a district spans several scenes. Rainfall is summed over the ``days`` that have a value.
    """
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    daily_headers = current_issues(
        headers.filter(
            col("variable").isin(*DAILY_VARIABLES) & col("obs_date").isNotNull()
        )
    )
    warped_tiles = warp_tiles(daily_headers, tiles.filter(col("band") == 1))
    return weekly_district_series(
        materialise(warp_headers(daily_headers)), warped_tiles, districts
    )


def weekly_surface_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's area of permanent or seasonal water for every Monday in the months it was observed.

    The monthly scenes are warped to the 1 km grid, and the latest version of a scene is used even if it is empty.
    ``observed_cells`` indicates how much of the district was cloud-free.
    """
    headers = read_table(spark, data_dir, "water_rasters")
    tiles = read_table(spark, data_dir, "water_tiles")
    districts = read_table(spark, data_dir, "districts")
    return weekly_water_area(
        *warp_current_issues(headers, tiles, new_work_dir(spark, "warped-water")),
        districts,
    )


def _get_valid_cells(headers: DataFrame, warped_tiles: DataFrame) -> DataFrame:
    return (
        georeferenced_cells(headers, warped_tiles, resent=False)
        .filter(col("value").isNotNull())
        .drop("srid")
    )
