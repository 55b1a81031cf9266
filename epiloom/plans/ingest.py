"""Ingestion jobs for the raw landing zone, the current case report table and vector layers."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from epiloom.domain import (
    ANALYSIS_SRID,
    DISTRICT_COL,
    DOMAINS,
    WEEK_COL,
    require_one_of,
)
from epiloom.functions.projection import get_utm_zone_params
from epiloom.functions.weeks import parse_date_prefix, monday_of, week_start
from epiloom.operators.raster.blocks import join_headers
from epiloom.operators.spatial.boundaries import reproject_geometries
from epiloom.primitives.revisions import get_latest_per_key
from epiloom.runtime import materialise, new_work_dir, map_concurrently
from epiloom.sources.geojson import (
    check_features,
    read_features,
    read_layer,
    usable_features,
    write_layer,
    write_polygons,
)
from epiloom.sources.keyed_table import IDS_PER_BUCKET, KeyedTable
from epiloom.sources.storage import create_empty_df, replace_where, overwrite_table
from epiloom.sources.tables import SCHEMAS, read_table

_RASTER_SOURCES = ("rasters", "raster_tiles")

# Source tables by domain. Rasters are routed by the domain in their header. Census data is loaded
# once rather than by date, so its domain has no sources to land.
DOMAIN_SOURCES = {
    "climatic": ("station_readings", *_RASTER_SOURCES),
    "satellite": _RASTER_SOURCES,
    "epidemiological": ("case_reports",),
    "landuse": ("forest_alerts", *_RASTER_SOURCES),
    "socioeconomic": (),
}

BOUNDARY_PROPERTIES = {
    DISTRICT_COL: "string",
    "district_name": "string",
    "region": "string",
}


def land_sources(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    start: date,
    end: date,
    domains: Sequence[str] = DOMAINS,
) -> DataFrame:
    """Copy rows dated ``start`` through ``end`` to ``raw_dir/<domain>/<source>.parquet``; return a weekly summary.

    Rows are written unchanged, with an added ``data_date``, and partitioned by week. Rerunning a date range
    overwrites only those days, even in a partially covered week. Other jobs can read the landing zone by using
    ``raw_dir/*`` as their data directory.
    """
    for domain in domains:
        require_one_of("domain", domain, DOMAINS)
    if start > end:
        raise ValueError(f"The date range starts on {start}, after its end on {end}")
    in_range = col("data_date").between(start, end) & col(WEEK_COL).between(
        monday_of(start), end
    )
    routes = [
        (domain, source)
        for domain in dict.fromkeys(domains)
        for source in DOMAIN_SOURCES[domain]
    ]
    date_cols = {
        "station_readings": parse_date_prefix(col("observed")),
        "case_reports": col("onset_date"),
        "forest_alerts": col("detected_on"),
        "rasters": col("obs_date"),
    }
    source_dfs = {
        source: read_table(spark, data_dir, source)
        .filter(date_col.between(start, end))
        .withColumn("data_date", date_col)
        for source, date_col in date_cols.items()
        if any(source == requested_source for _, requested_source in routes)
    }
    if "rasters" in source_dfs:
        # Scan and join the tiles once for all domains; each domain then reads its own partition.
        headers = source_dfs["rasters"].filter(col("domain").isin(*domains))
        tiles = add_tile_metadata(read_table(spark, data_dir, "raster_tiles"), headers)
        source_dfs["raster_tiles"] = overwrite_table(
            tiles, new_work_dir(spark, "landing"), ["domain"]
        )

    def land_source(route: tuple[str, str]) -> DataFrame:
        domain, source = route
        df = source_dfs[source].withColumn(WEEK_COL, week_start("data_date"))
        if source in _RASTER_SOURCES:
            df = df.filter(col("domain") == domain)
        if source == "raster_tiles":
            df = df.drop("domain")
        landed = replace_where(
            df, f"{raw_dir}/{domain}/{source}.parquet", [WEEK_COL], in_range
        ).filter(in_range)
        return landed.select(
            lit(domain).alias("domain"),
            lit(source).alias("source"),
            WEEK_COL,
            "data_date",
        )

    empty_df = create_empty_df(
        spark, f"domain string, source string, {WEEK_COL} date, data_date date"
    )
    return (
        reduce(
            DataFrame.unionByName,
            map_concurrently(spark, land_source, routes),
            empty_df,
        )
        .groupBy("domain", "source", WEEK_COL)
        .agg(
            count("*").alias("row_count"),
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("last_date"),
        )
    )


def add_tile_metadata(tiles: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the tiles matching ``headers``, with their ``domain`` and ``data_date``.

    Mosaics are joined per sheet, which spreads the join across many tasks.
    """
    metadata = headers.select(
        "raster_id", "height", "width", "domain", col("obs_date").alias("data_date")
    )
    return join_headers(tiles, metadata).drop("height", "width")


def case_report_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the keyed table that stores the latest revision of each case report."""
    return KeyedTable(
        spark,
        table_dir,
        SCHEMAS["case_reports"],
        ["report_id"],
        col("report_id") / IDS_PER_BUCKET,
    )


def merge_case_reports(batch: DataFrame, table_dir: str) -> None:
    """Upsert a batch into ``case_report_table``, ignoring duplicates and stale revisions.

    Only the existing IDs and revision numbers are read, and only new or revised reports are written.
    """
    table = case_report_table(batch.sparkSession, table_dir)
    existing = table.read(matching=batch).select(
        "report_id", col("revision").alias("stored_revision")
    )
    latest = get_latest_per_key(batch, table.keys, "revision").join(
        existing, "report_id", "left"
    )
    is_newer = isnull("stored_revision") | (col("revision") > col("stored_revision"))
    table.upsert(latest.filter(is_newer).drop("stored_revision"))


def load_map_features(raw_features: DataFrame, output_dir: str) -> DataFrame:
    """Write valid features to ``geometries`` and invalid ones to ``quarantine``; return all with their status."""
    validated = materialise(check_features(raw_features))
    writer = (
        usable_features(validated).hint("rebalance", "layer").write.partitionBy("layer")
    )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
        f"{output_dir}/geometries"
    )
    rejected = validated.filter(col("status") != "ok").select(
        *raw_features.columns, "status"
    )
    rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return validated


def export_boundaries(
    districts: DataFrame, output_dir: str, srid: int = ANALYSIS_SRID
) -> DataFrame:
    """Write ``boundaries`` as GeoJSON reprojected to ``srid``, then read them back and return them."""
    write_polygons(
        reproject_geometries(districts, srid),
        f"{output_dir}/boundaries",
        list(BOUNDARY_PROPERTIES),
    )
    return read_features(
        districts.sparkSession, f"{output_dir}/boundaries", BOUNDARY_PROPERTIES
    )


def reproject_layer(
    spark: SparkSession, source: str, destination: str, srid: int = ANALYSIS_SRID
) -> None:
    """Reproject the FeatureCollections at ``source`` to UTM zone ``srid``, writing to a new directory ``destination``.

    Source coordinates are in degrees unless a UTM zone is declared. Feature IDs, properties and geometry types are
    preserved. Files of any size are read in parallel, and each task writes its own FeatureCollection.
    """
    get_utm_zone_params(srid)
    layer = materialise(read_layer(spark, source))
    source_srids = [row.srid for row in layer.select("srid").distinct().collect()]
    write_layer(reproject_geometries(layer, srid, source_srids), destination, srid)
