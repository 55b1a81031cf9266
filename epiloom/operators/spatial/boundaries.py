"""Prepare tables with ``geometry`` and ``srid`` columns for spatial joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    flatten,
    format_string,
    lit,
    posexplode,
    raise_error,
    when,
)

from epiloom.domain import ANALYSIS_SRID, WGS84
from epiloom.functions.geometry import bounds, bucket_range, edges, project_geometry
from epiloom.primitives.columns import with_columns_evaluated_once
from epiloom.runtime import ensure_parallelism

BUCKET_KEY = ["bucket_x", "bucket_y"]


def reproject_geometries(
    df: DataFrame,
    target_srid: int = ANALYSIS_SRID,
    source_srids: Sequence[int] = (WGS84,),
) -> DataFrame:
    """Reproject geometries from ``source_srids`` to ``target_srid``. A row with any other SRID fails the job."""
    geometry, srid = col("geometry"), col("srid")
    geom_expr = when(srid == target_srid, geometry)
    for source_srid in source_srids:
        geom_expr = geom_expr.when(
            srid == source_srid, project_geometry(geometry, source_srid, target_srid)
        )
    geom_expr = geom_expr.otherwise(
        raise_error(format_string("Unexpected coordinate system EPSG:%s", srid))
    )
    projected = with_columns_evaluated_once(
        ensure_parallelism(df), {"geometry": geom_expr, "srid": lit(target_srid)}
    )
    return projected.select(*df.columns)


def split_polygons(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode geometries into one row per ``polygon_no``, with its ``edges`` and bounding box.

    This gives a distant exclave its own bounding box.
    """
    polygons = df.select(
        *keep_cols, posexplode("geometry").alias("polygon_no", "rings")
    )
    with_bounds = with_columns_evaluated_once(
        polygons, {"edges": edges("rings"), **bounds(flatten("rings"))}
    )
    return with_bounds.drop("rings")


def explode_to_buckets(boxes: DataFrame, bucket_size: Column | float) -> DataFrame:
    """Explode each row into one row per square grid bucket that its bounding box intersects."""
    x_buckets = boxes.withColumn(
        "bucket_x", explode(bucket_range(col("west"), col("east"), bucket_size))
    )
    return x_buckets.withColumn(
        "bucket_y", explode(bucket_range(col("south"), col("north"), bucket_size))
    )
