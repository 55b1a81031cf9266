"""Spatial queries: contiguity weights, hot spots, outbreak clusters and distances."""

from pyspark.sql import DataFrame, SparkSession

from epiloom.domain import CASE_COLUMNS, PANEL_KEY
from epiloom.operators.raster.rasterise import district_grid_cells
from epiloom.operators.risk import get_current_scores
from epiloom.operators.spatial.clusters import cluster_alerts
from epiloom.operators.spatial.contiguity import find_neighbour_pairs, row_standardise
from epiloom.operators.spatial.hotspots import (
    add_local_moran,
    add_spatial_lags,
    moran_permutation_test,
)
from epiloom.operators.spatial.nearest import nearest_post, nearest_water
from epiloom.plans.panel_build import describe_districts
from epiloom.sources.geojson import check_features, usable_features
from epiloom.sources.tables import read_table


def queen_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-standardised queen contiguity weights for districts that share any vertex.

    One row per ordered pair of neighbours. Each district's weights sum to 1, and islands have no rows.
    """
    return row_standardise(
        find_neighbour_pairs(read_table(spark, data_dir, "districts"), "queen")
    )


def rook_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-standardised rook contiguity weights for districts that share an edge.

    Like ``queen_weights``, but districts that share only a vertex are not neighbours.
    """
    return row_standardise(
        find_neighbour_pairs(read_table(spark, data_dir, "districts"), "rook")
    )


def spatial_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean weekly case count of each district's neighbours, for all diseases.

    One row per panel row of a known district. A non-reporting neighbour counts as 0 cases, and islands have a lag
    of 0.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    cols = list(CASE_COLUMNS.values())
    return (
        add_spatial_lags(panel.select(*PANEL_KEY, *cols), districts, cols)
        .dropna(subset="neighbours")
        .drop(*cols)
    )


def local_moran(
    spark: SparkSession, data_dir: str, column: str = "dengue_cases"
) -> DataFrame:
    """Return weekly hot and cold spot statistics: the spatial lag, local Moran's I and its quadrant.

    One row per panel row of a known district. Quadrant 1 is high-high and 3 is low-low; 2 (low-high) and 4
    (high-low) are spatial outliers.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    hotspots = add_local_moran(panel.select(*PANEL_KEY, column), districts, column)
    return hotspots.dropna(subset="neighbours").drop(column, "neighbours")


def moran_significance(
    spark: SparkSession, data_dir: str, column: str = "dengue_cases"
) -> DataFrame:
    """Test each weekly hot or cold spot for significance using 99 random permutations.

    One row per panel row of a known district, with a pseudo p-value that is significant below 0.05. Sampling is
    seeded, so results are reproducible.
    """
    panel = read_table(spark, data_dir, "district_weeks")
    districts = read_table(spark, data_dir, "districts")
    return moran_permutation_test(panel, districts, column)


def cells_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell of the common 1 km grid to the district that contains its centre.

    One row per matched cell. A centre on a boundary is assigned to exactly one district, and a very small district
    may have no cells.
    """
    return district_grid_cells(read_table(spark, data_dir, "districts"))


def _load_districts_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    districts = read_table(spark, data_dir, "districts")
    raw_features = read_table(spark, data_dir, "map_features")
    return districts, usable_features(check_features(raw_features))


def nearest_health_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's nearest health post and the distance to it.

    Uses the straight-line distance in kilometres from the district's centre to a post in any district. Ties are
    broken by the lowest id.
    """
    return nearest_post(*_load_districts_and_features(spark, data_dir))


def nearest_water_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each district's centre to the nearest river or lake.

    One row per district. The distance is in kilometres to the nearest point on any bank, which need not be a vertex.
    It is 0 if the centre is inside a lake.
    """
    return nearest_water(*_load_districts_and_features(spark, data_dir))


def district_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's median elevation and slope, and distances to the nearest health post and water body."""
    headers = read_table(spark, data_dir, "rasters")
    tiles = read_table(spark, data_dir, "raster_tiles")
    districts = read_table(spark, data_dir, "districts")
    map_features = read_table(spark, data_dir, "map_features")
    return describe_districts(headers, tiles, districts, map_features)


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts under alert into contiguous outbreak clusters, by disease and week.

    One row per district at warning level or above. A cluster is a connected component of these districts, identified
    by its lowest district code. This allows a response to be planned per cluster.
    """
    risk_scores = read_table(spark, data_dir, "risk_scores")
    districts = read_table(spark, data_dir, "districts")
    return cluster_alerts(get_current_scores(risk_scores), districts)
