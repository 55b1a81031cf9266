"""Regroup raster tiles into aligned blocks and read cell values from them.

Cells are shuffled as arrays, never as rows. A block is a fixed-size square of its raster, so even a single very
large mosaic is distributed across the cluster, and bands or rasters with different tilings share the same join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnan,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

BLOCK_SIDE = 128
BLOCK_KEY = ["block_row", "block_col"]
TILE_KEY = ["raster_id", "band", "row0", "col0"]
GRID_COLUMNS = ["srid", "x0", "y0", "dx", "dy", "width", "height"]

# Tiles are joined to headers per sheet to avoid skew. A sheet is a square raster region with this many cells per side.
_SHEET_SIDE = 2048
_SHEET_KEY = ["sheet_row", "sheet_col"]


def nodata_as_null(value: Column, nodata_col: str = "nodata") -> Column:
    """Return the cell value, or null if it is NaN or equals the raster's nodata value."""
    return when(
        ~isnan(value) & ~value.eqNullSafe(F.col(nodata_col).cast("float")), value
    )


def tile_height(tile_width: Column, cells: Column) -> Column:
    """Return the number of rows in a tile."""
    return (array_size(cells) / tile_width).cast("int")


def blocks_between(first: Column, last: Column) -> Column:
    """Return the indices of the blocks that overlap an inclusive range of rows or columns."""
    return sequence(
        floor(first / BLOCK_SIDE).cast("int"), floor(last / BLOCK_SIDE).cast("int")
    )


def join_headers(tiles: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join tiles to their raster headers. By default, tiles without a header are dropped.

    A single mosaic may account for a large share of all tiles. To avoid sending it all to one task, each header
    is replicated per sheet and the sheet is added to the join key.
    """
    for sheet_key, offset, dimension in zip(
        _SHEET_KEY, ("row0", "col0"), ("height", "width")
    ):
        tiles = tiles.withColumn(sheet_key, floor(F.col(offset) / _SHEET_SIDE))
        headers = headers.withColumn(
            sheet_key, explode(sequence(lit(0), floor(F.col(dimension) / _SHEET_SIDE)))
        )
    return tiles.join(headers, ["raster_id", *_SHEET_KEY], how).drop(*_SHEET_KEY)


def filter_tiles_by_headers(headers: DataFrame, tiles: DataFrame) -> DataFrame:
    """Semi-join tiles to ``headers`` so that other rasters' tiles are dropped before blocks are built."""
    return join_headers(
        tiles, headers.select("raster_id", "height", "width"), "left_semi"
    )


def explode_to_blocks(headers: DataFrame) -> DataFrame:
    """Explode each header into one row per block of its raster."""
    for block_key, dimension in zip(BLOCK_KEY, ("height", "width")):
        headers = headers.withColumn(
            block_key, explode(blocks_between(lit(0), F.col(dimension) - 1))
        )
    return headers


def georeferenced_cells(
    headers: DataFrame, tiles: DataFrame, resent: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stored cell with its centre ``(x, y)`` in the raster's ``srid``; nodata values become null.

    Pass ``resent=False`` to skip the deduplication shuffle when tiles are known to be unique. ``keep`` lists
    additional header columns to include in the output.
    """
    unique_tiles = tiles.dropDuplicates(TILE_KEY) if resent else tiles
    row = F.col("row0") + (F.col("place") / F.col("tile_width")).cast("int")
    col = F.col("col0") + F.col("place") % F.col("tile_width")
    return (
        join_headers(
            unique_tiles, headers.select("raster_id", *GRID_COLUMNS, "nodata", *keep)
        )
        .select("*", posexplode("cells").alias("place", "stored"))
        .select(
            "raster_id",
            "band",
            row.alias("cell_row"),
            col.alias("cell_col"),
            "srid",
            (F.col("x0") + (col + 0.5) * F.col("dx")).alias("x"),
            (F.col("y0") + (row + 0.5) * F.col("dy")).alias("y"),
            nodata_as_null(F.col("stored")).alias("value"),
            *keep,
        )
    )


def cells_to_tiles(cells: DataFrame) -> DataFrame:
    """Pack ``(raster_id, band, cell_row, cell_col, value)`` rows into one tile per block; missing cells are null."""
    row, col, top, left = map(F.col, ("cell_row", "cell_col", "row0", "col0"))
    width = F.col("right") - left + 1

    def flat_index(cell: Column) -> Column:
        return (cell.cell_row - top) * width + cell.cell_col - left

    def pad_to_next_cell(cell: Column, index: Column) -> Column:
        next_flat_index = coalesce(
            flat_index(get("present", index + 1)), (F.col("bottom") - top + 1) * width
        )
        return array_prepend(
            _null_cells(next_flat_index - flat_index(cell) - 1), cell.value
        )

    packed = concat(
        _null_cells(flat_index(F.col("present")[0])),
        flatten(transform("present", pad_to_next_cell)),
    )
    return (
        cells.withColumn("value", F.col("value").cast("float"))
        .groupBy("raster_id", "band", floor(row / BLOCK_SIDE), floor(col / BLOCK_SIDE))
        .agg(
            F.min(row).alias("row0"),
            F.min(col).alias("col0"),
            F.max(row).alias("bottom"),
            F.max(col).alias("right"),
            sort_array(collect_list(struct(row, col, "value"))).alias("present"),
        )
        .select(*TILE_KEY, width.alias("tile_width"), packed.alias("cells"))
    )


def group_band_pieces(tiles: DataFrame, band: int = 1, halo: int = 0) -> DataFrame:
    """Group a band's tiles into one row per raster and overlapping block, using a single shuffle.

    ``pieces`` holds the tiles clipped to the block plus a margin of ``halo`` cells, each as a rectangle
    ``struct<left, right, top, bottom, cells>``. Tiles are deduplicated map-side, so the size of each group is
    bounded by the block's area.
    """
    return (
        _split_tiles_by_block(tiles.filter(F.col("band") == band), halo)
        .groupBy("raster_id", *BLOCK_KEY)
        .agg(
            collect_set(struct("left", "right", "top", "bottom", "cells")).alias(
                "pieces"
            )
        )
    )


def assemble_band_blocks(tiles: DataFrame, band: int = 1, halo: int = 0) -> DataFrame:
    """Merge the pieces from ``group_band_pieces`` into one rectangular ``block`` that supports direct cell lookup.

    ``covered`` lists the rectangles ``struct<left, right, top, bottom>`` that the tiles cover.
    """
    pieces = F.col("pieces")
    grouped = (
        group_band_pieces(tiles, band, halo)
        .withColumn("pieces", sort_array(pieces))
        .withColumns({side: array_min(pieces[side]) for side in ("top", "left")})
        .withColumns({side: array_max(pieces[side]) for side in ("bottom", "right")})
    )
    cells = when(size(pieces) == 1, pieces[0].cells).otherwise(_merge_pieces(pieces))
    return grouped.select(
        "raster_id",
        *BLOCK_KEY,
        struct("top", "bottom", "left", "right", cells.alias("cells")).alias("block"),
        array_distinct(
            transform(pieces, lambda piece: piece.dropFields("cells"))
        ).alias("covered"),
    )


def cell_at(block: Column, row: Column, col: Column) -> Column:
    """Return the block's value at a raster row and column, or null if no tile covers that cell."""
    in_bounds = row.between(block.top, block.bottom) & col.between(
        block.left, block.right
    )
    return when(
        in_bounds,
        get(
            block.cells,
            (row - block.top) * (block.right - block.left + 1) + col - block.left,
        ),
    )


def slice_row_cells(
    piece: Column, row: Column, first_col: Column, last_col: Column
) -> Column:
    """Return an array of the piece's values for a column range in one row, or null if they do not overlap."""
    first = greatest(first_col, piece.left)
    last = least(last_col, piece.right)
    start = (row - piece.top) * (piece.right - piece.left + 1) + first - piece.left
    overlaps = row.between(piece.top, piece.bottom) & (first <= last)
    return when(overlaps, F.slice(piece.cells, start + 1, last - first + 1))


def _null_cells(count: Column) -> Column:
    return array_repeat(lit(None).cast("float"), count)


def _split_tiles_by_block(tiles: DataFrame, halo: int) -> DataFrame:
    row0, col0, width, cells = map(F.col, ("row0", "col0", "tile_width", "cells"))
    top, bottom, left, right = map(F.col, ("top", "bottom", "left", "right"))
    last_row = row0 + tile_height(width, cells) - 1
    last_col = col0 + width - 1
    block_top = F.col("block_row") * BLOCK_SIDE
    block_left = F.col("block_col") * BLOCK_SIDE
    overlap = {
        "top": greatest(row0, block_top - halo),
        "bottom": least(last_row, block_top + (BLOCK_SIDE - 1 + halo)),
        "left": greatest(col0, block_left - halo),
        "right": least(last_col, block_left + (BLOCK_SIDE - 1 + halo)),
    }
    is_full_tile = (bottom - top + 1) * (right - left + 1) == size(cells)
    clipped_rows = transform(
        sequence(top, bottom),
        lambda row: F.slice(
            cells, (row - row0) * width + left - col0 + 1, right - left + 1
        ),
    )
    return (
        tiles.filter(size(cells) > 0)
        .withColumn(
            "block_row",
            explode(blocks_between(greatest(row0 - halo, lit(0)), last_row + halo)),
        )
        .withColumn(
            "block_col",
            explode(blocks_between(greatest(col0 - halo, lit(0)), last_col + halo)),
        )
        .withColumns(overlap)
        .withColumn("cells", when(is_full_tile, cells).otherwise(flatten(clipped_rows)))
    )


def _merge_pieces(pieces: Column) -> Column:
    """Merge pieces into their bounding rectangle, filling gaps with nulls. Pieces must be sorted left to right."""

    def null_padding(row_cells: Column, length: Column) -> Column:
        return _null_cells(length - size(row_cells))

    def build_row(row: Column) -> Column:
        def append_piece(acc: Column, piece: Column) -> Column:
            width = piece.right - piece.left + 1
            offset = piece.left - F.col("left")
            row_slice = F.slice(piece.cells, (row - piece.top) * width + 1, width)
            can_append = row.between(piece.top, piece.bottom) & (offset >= size(acc))
            return when(
                can_append, concat(acc, null_padding(acc, offset), row_slice)
            ).otherwise(acc)

        full_width = F.col("right") - F.col("left") + 1
        empty_row = array().cast("array<float>")
        return aggregate(
            pieces,
            empty_row,
            append_piece,
            lambda acc: concat(acc, null_padding(acc, full_width)),
        )

    return flatten(transform(sequence("top", "bottom"), build_row))
