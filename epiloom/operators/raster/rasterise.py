"""Assign grid cells to districts using scanline rasterisation.

A cell belongs to the district that contains its centre, excluding holes. Instead of testing each cell, the
crossings of a district's edges with each row of cell centres are paired into runs of columns (even-odd rule), so
the cost scales with boundary length rather than area. Left and lower boundaries are inclusive, so a centre on a
shared boundary is assigned to exactly one district.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
)

from epiloom.domain import ANALYSIS_SRID, CELL_SIZE_M, DISTRICT_COL, WGS84
from epiloom.functions.geometry import edge_intersection_x
from epiloom.operators.raster.blocks import (
    BLOCK_KEY,
    BLOCK_SIDE,
    GRID_COLUMNS,
    blocks_between,
    cells_to_tiles,
)
from epiloom.operators.spatial.boundaries import (
    BUCKET_KEY,
    explode_to_buckets,
    reproject_geometries,
    split_polygons,
)
from epiloom.runtime import materialise, get_target_parallelism

# Base bucket size for the spatial join between grids and districts, and the bucket scales as multiples of that
# size. These settings affect performance only.
_BUCKET_DEGREES = 0.25
_BUCKET_METRES = 25_000.0
_BUCKET_SCALES = (1, 4, 16)


def grid_id() -> Column:
    """Return a hash of a header's georeferencing columns, shared by all rasters on the same grid."""
    return unhex(md5(concat_ws(",", *GRID_COLUMNS)))


def build_district_masks(
    headers: DataFrame, districts: DataFrame, srids: Sequence[int] | None = None
) -> DataFrame:
    """Build masks per ``grid_id``, district and block, encoded as ``runs`` of ``struct<row, first_col, last_col>``.

    Rasters from different dates usually share a grid, so each distinct grid is processed once. ``srids`` lists
    the headers' coordinate systems; if omitted, they are collected from ``headers``.
    """
    if srids is None:
        srids = [row.srid for row in headers.select("srid").distinct().collect()] or [
            WGS84
        ]
    geometries = districts.select(DISTRICT_COL, "srid", "geometry")
    projected = reduce(
        DataFrame.unionByName,
        [reproject_geometries(geometries, srid) for srid in srids],
    )
    polygons = split_polygons(projected, [DISTRICT_COL, "srid"])
    grids = headers.select(*GRID_COLUMNS).distinct().withColumn("grid_id", grid_id())

    crossings = _scanline_crossings(
        _join_overlapping_grids(polygons, grids),
        ["grid_id"],
        size=(F.col("width"), F.col("height")),
    )
    block_left = F.col("block_col") * BLOCK_SIDE
    clipped_run = struct(
        "row",
        greatest("first_col", block_left).alias("first_col"),
        least("last_col", block_left + (BLOCK_SIDE - 1)).alias("last_col"),
    )
    return (
        _crossings_to_runs(crossings, ["grid_id"])
        .withColumn(
            "block_col", explode(blocks_between(F.col("first_col"), F.col("last_col")))
        )
        .groupBy("grid_id", DISTRICT_COL, *BLOCK_KEY)
        .agg(collect_list(clipped_run).alias("runs"))
    )


def district_grid_cells(
    districts: DataFrame,
    srid: int = ANALYSIS_SRID,
    cell_size: float = CELL_SIZE_M,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each district's cells on the unbounded common grid. Cell (0, 0) has its lower-left corner at the origin.

    ``keep`` lists additional district columns to include in the output.
    """
    geometries = reproject_geometries(
        districts.select(DISTRICT_COL, *keep, "srid", "geometry"), srid
    )
    grid = {"x0": lit(0.0), "y0": lit(0.0), "dx": lit(cell_size), "dy": lit(-cell_size)}
    return _crossings_to_runs(
        _scanline_crossings(
            split_polygons(geometries, [DISTRICT_COL, *keep]).withColumns(grid), keep
        ),
        keep,
    ).select(
        explode(sequence("first_col", "last_col")).alias("grid_col"),
        (-F.col("row") - 1).alias("grid_row"),
        DISTRICT_COL,
        *keep,
    )


def rasterise_districts(
    districts: DataFrame,
    value_col: str,
    srid: int = ANALYSIS_SRID,
    cell_size: float = CELL_SIZE_M,
) -> tuple[DataFrame, DataFrame]:
    """Rasterise each district's ``value_col`` onto the common grid and return the header and tiles.

    The raster's extent is the bounding box of the districts' cells. If there are no cells, both DataFrames are empty.
    """
    cells = materialise(
        district_grid_cells(districts, srid, cell_size, keep=[value_col]).drop(
            DISTRICT_COL
        )
    )
    bounds = {
        "left": F.min("grid_col"),
        "right": F.max("grid_col"),
        "top": F.max("grid_row"),
        "bottom": F.min("grid_row"),
    }
    extent = materialise(
        cells.agg(*[bound.alias(side) for side, bound in bounds.items()]).dropna()
    )
    left, right, top, bottom = map(F.col, bounds)
    raster_id = lit(1).cast("bigint").alias("raster_id")
    resolution = float(cell_size)
    header = extent.select(
        raster_id,
        lit(srid).alias("srid"),
        (left * resolution).alias("x0"),
        ((top + 1) * resolution).alias("y0"),
        lit(resolution).alias("dx"),
        lit(-resolution).alias("dy"),
        (right - left + 1).alias("width"),
        (top - bottom + 1).alias("height"),
        lit(1).alias("bands"),
        lit(None).cast("double").alias("nodata"),
    )
    raster_cells = cells.withColumn(
        "corner", extent.select(struct(top, left)).scalar()
    ).select(
        raster_id,
        lit(1).alias("band"),
        (F.col("corner.top") - F.col("grid_row")).alias("cell_row"),
        (F.col("grid_col") - F.col("corner.left")).alias("cell_col"),
        F.col(value_col).alias("value"),
    )
    return header, cells_to_tiles(raster_cells)


def _join_overlapping_grids(polygons: DataFrame, grids: DataFrame) -> DataFrame:
    """Join polygons to grids whose bounding boxes overlap theirs.

    Pairs are deduplicated by keeping only the bucket that contains the overlap's lower-left corner. Grids are
    bucketed at every scale, but each polygon only at the scale that matches its size. A large district's long
    boundary is therefore shuffled a few times rather than once per small bucket it covers.
    """
    base_size = when(F.col("srid") == WGS84, _BUCKET_DEGREES).otherwise(_BUCKET_METRES)
    bucket_size = base_size * F.col("scale")
    span = (
        greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
        / base_size
    )
    polygon_scale = coalesce(
        *[when(span <= scale, scale) for scale in _BUCKET_SCALES],
        lit(_BUCKET_SCALES[-1]),
    )
    extent = {
        "west": F.col("x0"),
        "east": F.col("x0") + F.col("width") * F.col("dx"),
        "south": F.col("y0") + F.col("height") * F.col("dy"),
        "north": F.col("y0"),
    }
    grids_by_scale = grids.withColumns(extent).withColumn(
        "scale", explode(lit(list(_BUCKET_SCALES)))
    )
    grid_buckets = explode_to_buckets(grids_by_scale, bucket_size).drop(*extent)
    west = greatest("west", extent["west"])
    south = greatest("south", extent["south"])
    return (
        explode_to_buckets(polygons.withColumn("scale", polygon_scale), bucket_size)
        .join(grid_buckets.hint("shuffle_hash"), ["srid", "scale", *BUCKET_KEY])
        .filter(
            (west <= least("east", extent["east"]))
            & (south <= least("north", extent["north"]))
        )
        .filter(
            (floor(west / bucket_size) == F.col("bucket_x"))
            & (floor(south / bucket_size) == F.col("bucket_y"))
        )
    )


def _scanline_crossings(
    polygons: DataFrame, keys: Sequence[str], size: tuple[Column, Column] | None = None
) -> DataFrame:
    """For each crossing of an edge with a row of cell centres, return the first column at or to the right of it."""
    edge = F.col("edge")

    def last_row_at_or_above(y: Column) -> Column:
        return floor((y - F.col("y0")) / F.col("dy") - 0.5)

    first_row = last_row_at_or_above(edge.y2) + 1
    last_row = last_row_at_or_above(edge.y1)
    x = edge_intersection_x(edge, F.col("y0") + (F.col("row") + 0.5) * F.col("dy"))
    col = ceil((x - F.col("x0")) / F.col("dx") - 0.5)
    if size is not None:
        width, height = size
        first_row = greatest(first_row, lit(0))
        last_row = least(last_row, height - 1)
        col = least(greatest(col, lit(0)), width)
    return (
        polygons.withColumn("edge", explode("edges"))
        .filter(first_row <= last_row)
        .withColumn(
            "row", explode(sequence(first_row.cast("int"), last_row.cast("int")))
        )
        .select(*keys, DISTRICT_COL, "row", col.cast("int").alias("col"))
    )


def _crossings_to_runs(crossings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each row's crossings into runs. Partitioning by block row spreads large districts across tasks."""
    partition_cols = [*keys, DISTRICT_COL, "block_row"]
    return (
        crossings.withColumn("block_row", floor(F.col("row") / BLOCK_SIDE).cast("int"))
        .repartition(get_target_parallelism(crossings.sparkSession), *partition_cols)
        .groupBy(*partition_cols, "row")
        .agg(sort_array(collect_list("col")).alias("cols"))
        .select("*", posexplode("cols").alias("turn", "first_col"))
        .filter(F.col("turn") % 2 == 0)
        .select(
            *partition_cols,
            "row",
            "first_col",
            (get("cols", F.col("turn") + 1) - 1).alias("last_col"),
        )
        .filter(F.col("first_col") <= F.col("last_col"))
    )
