"""Warp rasters onto a metric grid.

The unit of work is one target tile. Source tiles are shuffled to the target tiles they can affect, and each target
tile is resampled with NumPy. High-resolution sources use smaller target tiles, which bounds the number of source
cells per target tile regardless of raster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    struct,
)

from epiloom.domain import ANALYSIS_SRID, CELL_SIZE_M, require_one_of
from epiloom.functions.projection import transform_coordinates, get_utm_zone_params
from epiloom.operators.raster.blocks import (
    BLOCK_SIDE,
    GRID_COLUMNS,
    join_headers,
    tile_height,
)
from epiloom.primitives.arrays import split_into_lists
from epiloom.sources.tables import SCHEMAS

WARPED_NODATA = -9999.0
RESAMPLING_METHODS = ("bilinear", "nearest")

# Number of points per side, including corners, used to densify a rectangle's outline for reprojection.
_RASTER_OUTLINE_POINTS = 21
_TILE_OUTLINE_POINTS = 5
# A projected tile outline can curve outwards between those points, so pad it by this fraction of its size.
_TILE_OUTLINE_MARGIN = 0.02

_MAX_SOURCE_SIDE = 512
_CELLS_PER_BATCH = 2_000_000

# A valid value that collides with the nodata sentinel is stored as the next representable float32.
_NEXT_AFTER_NODATA = np.nextafter(np.float32(WARPED_NODATA), np.float32(0))


@dataclass(frozen=True)
class WarpSettings:
    """Target UTM zone, cell size in metres and resampling method (``bilinear``, or ``nearest`` for categorical data).

    The target grid's origin is the top-left corner of the source's projected bounding box. With ``aligned``, the
    origin is snapped outwards to a multiple of the cell size so that cells line up across rasters.
    """

    srid: int = ANALYSIS_SRID
    cell_size: float = CELL_SIZE_M
    resampling: str = "bilinear"
    aligned: bool = False

    def __post_init__(self) -> None:
        get_utm_zone_params(self.srid)
        require_one_of("resampling", self.resampling, RESAMPLING_METHODS)
        if not self.cell_size > 0:
            raise ValueError(f"cell_size must be positive; got {self.cell_size!r}")


DEFAULT_WARP = WarpSettings()


def warp_headers(headers: DataFrame, warp: WarpSettings = DEFAULT_WARP) -> DataFrame:
    """Return the headers of the warped rasters."""
    return _with_target_grid(headers, warp).select(*headers.columns)


def warp_tiles(
    headers: DataFrame, tiles: DataFrame, warp: WarpSettings = DEFAULT_WARP
) -> DataFrame:
    """Warp the tiles of all bands onto the target grid, omitting output tiles with no valid cells.

    Bilinear weights are renormalised over the valid cells among the four neighbouring source cells. Target cells
    whose centres fall outside the source are set to nodata.
    """
    grids = _with_target_grid(
        headers.select("raster_id", *GRID_COLUMNS, "nodata"), warp
    )
    # The join needs the source dimensions; assigning target tiles afterwards needs the target dimensions.
    target_grids = grids.withColumnsRenamed(
        {"width": "target_width", "height": "target_height"}
    )
    joined = join_headers(
        tiles.filter(size("cells") > 0),
        target_grids.select("*", "source.width", "source.height"),
    )
    target_tile_key = ["x0", "y0", "top", "left", "rows", "cols"]
    return (
        _explode_to_target_tiles(joined, warp)
        .groupBy("raster_id", "band", *target_tile_key, "source")
        .agg(collect_set(struct("row0", "col0", "tile_width", "cells")).alias("tiles"))
        .sortWithinPartitions(*target_tile_key)
        .mapInArrow(partial(_resample_batches, warp), SCHEMAS["raster_tiles"])
    )


def _projected_box(
    srid: Column, bbox: list[Column], target_srid: int, points_per_side: int
) -> Column:
    """Reproject a bounding box's densified outline and return its bounds as ``struct<west, south, east, north>``."""
    fractions = np.linspace(0.0, 1.0, points_per_side)
    x_fractions = np.concatenate(
        [fractions, fractions, np.zeros_like(fractions), np.ones_like(fractions)]
    )
    y_fractions = np.roll(x_fractions, 2 * points_per_side)

    @arrow_udf("west double, south double, east double, north double")
    def projected_box(srids: pa.Array, *bounds: pa.Array) -> pa.Array:
        west, south, east, north = (bound.to_numpy()[:, None] for bound in bounds)
        x = west + x_fractions * (east - west)
        y = north + y_fractions * (south - north)
        for source_srid in np.unique(srids):
            mask = srids.to_numpy() == source_srid
            x[mask], y[mask] = transform_coordinates(
                np, x[mask], y[mask], int(source_srid), target_srid
            )
        projected_bounds = [x.min(axis=1), y.min(axis=1), x.max(axis=1), y.max(axis=1)]
        return pa.StructArray.from_arrays(
            projected_bounds, ["west", "south", "east", "north"]
        )

    return projected_box(srid, *bbox)


def _source_box(
    top: Column, left: Column, bottom: Column, right: Column
) -> list[Column]:
    source = F.col("source")
    west, east = (source.x0 + col * source.dx for col in (left, right))
    north, south = (source.y0 + row * source.dy for row in (top, bottom))
    return [west, south, east, north]


def _with_target_grid(headers: DataFrame, warp: WarpSettings) -> DataFrame:
    """Replace the grid columns with the target grid, preserving the originals in the ``source`` struct."""
    bbox = F.col("box")
    cell_size = float(warp.cell_size)
    source_bbox = _source_box(lit(0), lit(0), F.col("height"), F.col("width"))
    x0 = floor(bbox.west / cell_size) * cell_size if warp.aligned else bbox.west
    y0 = ceil(bbox.north / cell_size) * cell_size if warp.aligned else bbox.north
    target_grid = {
        "srid": lit(warp.srid),
        "x0": x0,
        "y0": y0,
        "dx": lit(cell_size),
        "dy": lit(-cell_size),
        "width": ceil((bbox.east - x0) / cell_size).cast("int"),
        "height": ceil((y0 - bbox.south) / cell_size).cast("int"),
        "nodata": lit(WARPED_NODATA),
    }
    return (
        headers.withColumn("source", struct(*GRID_COLUMNS, "nodata"))
        .withColumn(
            "box",
            _projected_box(
                F.col("srid"), source_bbox, warp.srid, _RASTER_OUTLINE_POINTS
            ),
        )
        .withColumns(target_grid)
        .drop("box")
    )


def _explode_to_target_tiles(tiles: DataFrame, warp: WarpSettings) -> DataFrame:
    """Replicate each source tile for every target tile ``(top, left, rows, cols)`` within one source cell of it."""
    row0, col0, width, tile_size, bbox = map(
        F.col, ("row0", "col0", "tile_width", "side", "box")
    )
    target_width = F.col("target_width")
    target_height = F.col("target_height")
    scale_factor = least(
        target_width / F.col("source.width"), target_height / F.col("source.height")
    )
    scaled_tile_size = F.pow(lit(2), floor(log2(scale_factor * _MAX_SOURCE_SIDE))).cast(
        "int"
    )
    padded_bbox = _source_box(
        row0 - 1,
        col0 - 1,
        row0 + tile_height(width, F.col("cells")) + 1,
        col0 + width + 1,
    )
    margin = (
        greatest(bbox.east - bbox.west, bbox.north - bbox.south) * _TILE_OUTLINE_MARGIN
    )

    def explode_tile_offsets(
        start_metres: Column, end_metres: Column, num_cells: Column
    ) -> Column:
        def tile_offset(metres: Column) -> Column:
            cell_index = least(
                greatest(floor(metres / warp.cell_size), lit(0)), num_cells - 1
            ).cast("int")
            return cell_index - cell_index % tile_size

        return explode(
            sequence(
                tile_offset(start_metres - margin),
                tile_offset(end_metres + margin),
                tile_size,
            )
        )

    return (
        tiles.withColumn(
            "side", greatest(least(scaled_tile_size, lit(BLOCK_SIDE)), lit(1))
        )
        .withColumn(
            "box",
            _projected_box(
                F.col("source.srid"), padded_bbox, warp.srid, _TILE_OUTLINE_POINTS
            ),
        )
        .withColumn(
            "top",
            explode_tile_offsets(
                F.col("y0") - bbox.north, F.col("y0") - bbox.south, target_height
            ),
        )
        .withColumn(
            "left",
            explode_tile_offsets(
                bbox.west - F.col("x0"), bbox.east - F.col("x0"), target_width
            ),
        )
        .withColumn("rows", least(tile_size, target_height - F.col("top")))
        .withColumn("cols", least(tile_size, target_width - F.col("left")))
    )


def _resample_batches(
    warp: WarpSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Tiles of rasters with the same footprint arrive consecutively, so cache the expensive inverse projection.
    cached_target_centres = lru_cache(maxsize=4)(partial(_target_centres, warp))
    buffer, cell_count = [], 0
    for batch in batches:
        for target, source_tiles in zip(
            batch.drop_columns("tiles").to_pylist(), _unpack_tiles(batch["tiles"])
        ):
            tile_key = (
                target[name] for name in ("x0", "y0", "top", "left", "rows", "cols")
            )
            x, y = cached_target_centres(target["source"]["srid"], *tile_key)
            values = _resample(x, y, target["source"], source_tiles, warp.resampling)
            if not np.isnan(values).all():
                buffer.append((target, values))
                cell_count += len(values)
            if cell_count >= _CELLS_PER_BATCH:
                yield _pack_tiles(buffer)
                buffer, cell_count = [], 0
    if buffer:
        yield _pack_tiles(buffer)


def _target_centres(
    warp: WarpSettings,
    srid: int,
    x0: float,
    y0: float,
    top: int,
    left: int,
    rows: int,
    cols: int,
) -> tuple:
    x = x0 + (np.arange(left, left + cols) + 0.5) * warp.cell_size
    y = y0 - (np.arange(top, top + rows) + 0.5) * warp.cell_size
    return tuple(
        axis.ravel()
        for axis in np.broadcast_arrays(
            *transform_coordinates(np, x, y[:, None], warp.srid, srid)
        )
    )


def _resample(
    x: np.ndarray, y: np.ndarray, source: dict, tiles: list[tuple], resampling: str
) -> np.ndarray:
    """Sample the source as float32 at points in its own coordinate system, returning NaN where it has no data."""
    values = np.full(len(x), np.nan, np.float32)
    row = (y - source["y0"]) / source["dy"]
    col = (x - source["x0"]) / source["dx"]
    in_bounds = (
        (row >= 0) & (row < source["height"]) & (col >= 0) & (col < source["width"])
    )
    if in_bounds.any():
        row, col = row[in_bounds], col[in_bounds]
        top, left = int(row.min()) - 1, int(col.min()) - 1
        window = _build_mosaic(
            tiles, top, left, bottom=int(row.max()) + 1, right=int(col.max()) + 1
        )
        if source["nodata"] is not None:
            window[window == np.float32(source["nodata"])] = np.nan
        sample = _sample_bilinear if resampling == "bilinear" else _sample_nearest
        values[in_bounds] = sample(window, row - top, col - left)
    return values


def _build_mosaic(
    tiles: list[tuple], top: int, left: int, bottom: int, right: int
) -> np.ndarray:
    """Mosaic source tiles into a window with inclusive bounds, leaving uncovered cells as NaN."""
    window = np.full((bottom - top + 1, right - left + 1), np.nan, np.float32)
    for row0, col0, cells in tiles:
        clipped = cells[max(top - row0, 0) :, max(left - col0, 0) :]
        dest = window[max(row0 - top, 0) :, max(col0 - left, 0) :][
            : clipped.shape[0], : clipped.shape[1]
        ]
        dest[:] = clipped[: dest.shape[0], : dest.shape[1]]
    return window


def _sample_nearest(window: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    return window[row.astype(int), col.astype(int)]


def _sample_bilinear(
    window: np.ndarray, row: np.ndarray, col: np.ndarray
) -> np.ndarray:
    """Interpolate each point as the weighted mean of the four surrounding cells, ignoring NaN cells."""
    (row_frac, top_row), (col_frac, left_col) = np.modf(row - 0.5), np.modf(col - 0.5)
    stride = window.shape[1]
    corners = window.ravel()[
        (top_row * stride + left_col).astype(int)
        + np.array([[0], [1], [stride], [stride + 1]])
    ]
    weights = np.array(
        [
            (1 - row_frac) * (1 - col_frac),
            (1 - row_frac) * col_frac,
            row_frac * (1 - col_frac),
            row_frac * col_frac,
        ]
    )
    weights[np.isnan(corners)] = 0.0
    with np.errstate(invalid="ignore"):
        return (np.where(weights > 0, corners, 0.0) * weights).sum(
            axis=0
        ) / weights.sum(axis=0)


def _unpack_tiles(
    tile_lists: pa.ListArray,
) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Yield each row's source tiles as ``(row0, col0, cells)`` tuples, avoiding per-cell copies."""
    tiles = tile_lists.flatten()
    cells = tiles.field("cells")
    arrays = np.split(
        cells.flatten().to_numpy(zero_copy_only=False),
        np.cumsum(cells.value_lengths())[:-1],
    )
    metadata = (
        tiles.field(name).to_pylist() for name in ("row0", "col0", "tile_width")
    )
    unpacked = (
        (row0, col0, array.reshape(-1, width))
        for row0, col0, width, array in zip(*metadata, arrays)
    )
    for count in tile_lists.value_lengths().to_pylist():
        yield [next(unpacked) for _ in range(count)]


def _pack_tiles(resampled_tiles: list[tuple[dict, np.ndarray]]) -> pa.RecordBatch:
    """Pack resampled tiles into a record batch with the tile schema, replacing NaN with the nodata sentinel."""
    targets, arrays = zip(*resampled_tiles)
    values = np.concatenate(arrays)
    values[values == WARPED_NODATA] = _NEXT_AFTER_NODATA
    values[np.isnan(values)] = WARPED_NODATA
    fields = {"band": "band", "row0": "top", "col0": "left", "tile_width": "cols"}
    return pa.record_batch(
        {
            "raster_id": pa.array(
                [target["raster_id"] for target in targets], pa.int64()
            ),
            **{
                name: pa.array([target[field] for target in targets], pa.int32())
                for name, field in fields.items()
            },
            "cells": split_into_lists(pa.array(values), list(map(len, arrays))),
        }
    )
