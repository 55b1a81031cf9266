"""Raster warping has no reference SQL, so it is tested against an in-memory, cell-by-cell implementation."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from epiloom.functions.projection import transform_coordinates
from epiloom.functions.weeks import monday_of
from epiloom.operators.raster.blocks import (
    cells_to_tiles,
    georeferenced_cells,
    filter_tiles_by_headers,
)
from epiloom.operators.raster.rasterise import district_grid_cells, rasterise_districts
from epiloom.operators.raster.warp import WarpSettings, warp_headers, warp_tiles
from epiloom.plans.ingest import add_tile_metadata
from epiloom.queries import rasters
from tests.support import (
    NAN,
    assert_same_rows,
    make_box,
    make_district,
    largest_partition_fraction,
    plain_shuffles,
    run_sql,
    setting,
    make_df,
)

CELL_COLUMNS = ["raster_id", "band", "cell_row", "cell_col", "x", "y", "value"]


def make_header(raster_id, values, cell_size=1000.0, **overrides):
    height, width = np.shape(values)
    grid = {
        "srid": 32718,
        "x0": 0.0,
        "y0": height * cell_size,
        "dx": cell_size,
        "dy": -cell_size,
        "width": width,
        "height": height,
    }
    return {
        "raster_id": raster_id,
        "variable": "elevation_m",
        "bands": 1,
        "nodata": -1.0,
        **grid,
        **overrides,
    }


def cut(raster_id, values, tile_height, tile_width, band=1):
    values = np.asarray(values, np.float32)
    offsets = [
        (top, left)
        for top in range(0, len(values), tile_height)
        for left in range(0, values.shape[1], tile_width)
    ]
    tiles = [
        (top, left, values[top : top + tile_height, left : left + tile_width])
        for top, left in offsets
    ]
    return [
        (raster_id, band, top, left, tile.shape[1], tile.ravel().tolist())
        for top, left, tile in tiles
    ]


def reference_warp(headers, tiles, nearest=False):
    """Warp the rasters in memory and return every target cell, including nodata cells."""
    cells_by_band = defaultdict(dict)
    for raster_id, band, row0, col0, width, cells in tiles:
        cells_by_band[raster_id, band] |= {
            (row0 + i // width, col0 + i % width): value
            for i, value in enumerate(cells)
        }
    result = []
    for header in headers:
        grid_cols, grid_rows = np.meshgrid(
            np.linspace(0, header["width"], 21), np.linspace(0, header["height"], 21)
        )
        source_coords = (
            header["x0"] + grid_cols * header["dx"],
            header["y0"] + grid_rows * header["dy"],
        )
        xs, ys = transform_coordinates(np, *source_coords, header["srid"], 32718)
        rows, cols = np.indices(
            (math.ceil(np.ptp(ys) / 1000), math.ceil(np.ptp(xs) / 1000))
        ).reshape(2, -1)
        x, y = xs.min() + 1000 * cols + 500, ys.max() - 1000 * rows - 500
        source_x, source_y = transform_coordinates(np, x, y, 32718, header["srid"])
        pixel_coords = list(
            zip(
                (source_y - header["y0"]) / header["dy"],
                (source_x - header["x0"]) / header["dx"],
            )
        )
        for band in range(1, header["bands"] + 1):
            cells = cells_by_band[header["raster_id"], band].items()
            valid_cells = {
                pos: cell
                for pos, cell in cells
                if cell not in (None, header["nodata"]) and not math.isnan(cell)
            }
            values = [
                sample(valid_cells, header, row, col, nearest)
                for row, col in pixel_coords
            ]
            result += [
                (header["raster_id"], band, *cell)
                for cell in zip(rows, cols, x, y, values)
            ]
    return pd.DataFrame(result, columns=CELL_COLUMNS)


def sample(valid_cells, header, row, col, nearest):
    if not (0 <= row < header["height"] and 0 <= col < header["width"]):
        return NAN
    if nearest:
        return valid_cells.get((int(row), int(col)), NAN)
    neighbours = [
        (math.floor(row - 0.5) + i, math.floor(col - 0.5) + j)
        for i in (0, 1)
        for j in (0, 1)
    ]
    weights = {
        (r, c): (1 - abs(row - r - 0.5)) * (1 - abs(col - c - 0.5))
        for r, c in neighbours
        if (r, c) in valid_cells
    }
    total = sum(weights.values())
    return (
        float(
            np.float32(
                sum(valid_cells[pos] * weight for pos, weight in weights.items())
                / total
            )
        )
        if total
        else NAN
    )


def reference_cell_districts(cells, districts):
    x = cells.x.to_numpy()
    y = cells.y.to_numpy()
    district_ids = np.full(len(cells), None)
    for district in districts:
        inside = np.zeros(len(cells), bool)
        for ring in (ring for polygon in district["geometry"] for ring in polygon):
            xs, ys = transform_coordinates(
                np, *pd.DataFrame(ring).to_numpy().T, 4326, 32718
            )
            for x1, y1, x2, y2 in zip(xs, ys, xs[1:], ys[1:]):
                if y1 != y2:
                    inside ^= ((y1 > y) != (y2 > y)) & (
                        x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
                    )
        district_ids[inside] = district["ubigeo"]
    return district_ids


def assert_same_cells(actual, expected):
    """Assert that the cells match, allowing for float32 precision (about seven significant digits)."""
    assert_same_rows(
        actual,
        pa.Table.from_pandas(expected[actual.columns], preserve_index=False),
        tolerance=1e-3,
    )


@pytest.fixture(scope="module", params=["small_dir", "rough_dir"])
def by_hand(request):
    data_dir = request.getfixturevalue(request.param)
    headers = run_sql(data_dir, "FROM rasters")
    tiles = [
        tuple(tile.values())
        for tile in run_sql(data_dir, "FROM raster_tiles").to_pylist()
    ]
    cells = reference_warp(headers.to_pylist(), tiles)
    cells["ubigeo"] = reference_cell_districts(
        cells, run_sql(data_dir, "FROM districts").to_pylist()
    )
    return data_dir, headers, tiles, cells.merge(headers.to_pandas(), on="raster_id")


def test_bilinear_warp_of_all_rasters(spark, by_hand):
    data_dir, _, _, cells = by_hand
    assert_same_cells(
        rasters.reproject_rasters(spark, data_dir), cells.dropna(subset="value")
    )


def test_nearest_neighbour_warp_of_land_cover(spark, by_hand):
    data_dir, headers, tiles, _ = by_hand
    mosaics = [
        header for header in headers.to_pylist() if header["variable"] == "land_cover"
    ]
    assert_same_cells(
        rasters.reproject_land_cover(spark, data_dir),
        reference_warp(mosaics, tiles, nearest=True).dropna(),
    )


def test_zonal_statistics_of_warped_rasters(spark, by_hand):
    data_dir, _, _, cells = by_hand
    zones = cells[cells.band == 1].groupby(["raster_id", "ubigeo"]).value
    expected = (
        zones.agg(["mean", "min", "max", "count"])
        .assign(std=zones.std(ddof=0))
        .reset_index()
    )
    result = rasters.raster_etl(spark, data_dir)
    assert_same_cells(result.select(*expected.columns), expected)
    for obs_date, *week_fields in (
        result.select("obs_date", "epi_year", "epi_week", "epi_week_start")
        .distinct()
        .collect()
    ):
        assert week_fields == (
            [*obs_date.isocalendar()[:2], monday_of(obs_date)]
            if obs_date
            else [None] * 3
        )


def test_weekly_series_aggregates_latest_revision_of_each_scene(spark, by_hand):
    data_dir, _, _, cells = by_hand
    daily = cells[
        cells.variable.isin(["precip_mm", "temp_mean_c", "lst_day_c"])
        & cells.obs_date.notna()
    ]
    latest = daily[
        daily.raster_id
        == daily.groupby(["scene", "variable", "obs_date"]).raster_id.transform("max")
    ]
    daily_means = (
        latest.groupby(["ubigeo", "variable", "obs_date"])
        .value.mean()
        .dropna()
        .reset_index()
    )
    weekly = daily_means.groupby(
        [
            "ubigeo",
            "variable",
            daily_means.obs_date.map(monday_of).rename("epi_week_start"),
        ]
    ).value
    expected = weekly.agg(days="count", total="sum", value="mean").reset_index()
    expected["value"] = expected.total.where(
        expected.variable == "precip_mm", expected.value
    )
    assert_same_cells(rasters.raster_weekly_series(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("shape", "cell", "grid"),
    [
        ((30, 40), 0.06, {"srid": 4326, "x0": -89.0, "y0": 1.0}),
        ((12, 25), 0.1, {"srid": 4326, "x0": -76.3, "y0": -17.0}),
        ((700, 600), 15.0, {}),
    ],
    ids=["far west on the equator", "across the meridian", "very fine"],
)
def test_multi_tile_warp_handles_missing_and_duplicate_source_tiles(
    spark, shape, cell, grid
):
    values = np.random.default_rng(4).choice([-1.0, NAN, *range(30)], shape)
    header = make_header(1, values, cell, **grid)
    tiles = cut(1, values, shape[0] // 7, shape[1] // 5 + 1)[1:]
    headers_df = make_df(spark, "rasters", [header])
    tiles_df = make_df(spark, "raster_tiles", tiles + tiles[:4])
    cells = georeferenced_cells(
        warp_headers(headers_df), warp_tiles(headers_df, tiles_df), resent=False
    )
    assert_same_cells(
        cells.drop("srid").dropna(), reference_warp([header], tiles).dropna()
    )


def test_warp_preserves_valid_value_equal_to_nodata_sentinel(spark):
    headers = make_df(spark, "rasters", [make_header(1, [[0, 0]], nodata=None)])
    warped = warp_tiles(
        headers, make_df(spark, "raster_tiles", cut(1, [[-9999, NAN]], 1, 2))
    )
    values = [
        row.value
        for row in georeferenced_cells(warp_headers(headers), warped)
        .orderBy("cell_col")
        .collect()
    ]
    assert values == [pytest.approx(-9999), None]


def test_sparse_cells_round_trip_through_tiles(spark):
    values = np.random.default_rng(11).choice([NAN, NAN, 1.5, 2.5], (140, 150))
    values[0, :3] = NAN
    headers = make_df(spark, "rasters", [make_header(1, values)])
    cells = georeferenced_cells(
        headers, make_df(spark, "raster_tiles", cut(1, values, 33, 70))
    ).dropna()
    assert_same_rows(
        georeferenced_cells(headers, cells_to_tiles(cells)).dropna(), cells
    )


def test_large_mosaic_spans_partitions_when_broadcast_join_is_disabled(spark):
    offsets = [
        (top, left)
        for top in range(0, 20_000, 2047)
        for left in (0, 2047, 2048, 19_999)
    ]
    headers = make_df(
        spark, "rasters", [make_header(1, [[0]], width=20_000, height=20_000)]
    )
    tiles = make_df(
        spark,
        "raster_tiles",
        [
            (raster_id, 1, *offset, 1, [0.5])
            for raster_id in (1, 2)
            for offset in offsets
        ],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            rows = (
                filter_tiles_by_headers(headers, tiles)
                .select("row0", "col0", spark_partition_id().alias("task"))
                .collect()
            )
    assert sorted(row[:2] for row in rows) == offsets
    assert len({row.task for row in rows}) > 4


def test_rasterise_districts_fits_extent_to_bounding_box(spark):
    districts = [
        make_district("1", [make_box(-2000, 0, 0, 1000)]),
        make_district("2", [make_box(1000, -2000, 2000, -1000)]),
    ]
    risk_df = make_df(spark, "districts", districts).withColumn(
        "risk", F.col("ubigeo").cast("double")
    )
    headers, tiles = rasterise_districts(risk_df, "risk")
    assert headers.select("x0", "y0", "width", "height").collect() == [
        (-2000, 1000, 4, 3)
    ]
    cells = georeferenced_cells(headers, tiles).select("x", "y", "value").dropna()
    assert sorted(cells.collect()) == [
        (-1500, 500, 1),
        (-500, 500, 1),
        (1500, -1500, 2),
    ]
    assert all(
        df.isEmpty()
        for df in rasterise_districts(risk_df.where(F.col("risk") > 2), "risk")
    )


def test_aligned_warp_snaps_origin_to_multiple_of_cell_size(spark):
    headers = make_df(
        spark, "rasters", [make_header(1, np.zeros((2, 2)), x0=-300.0, y0=2300.0)]
    )
    warped = warp_headers(headers, WarpSettings(aligned=True)).first()
    assert (warped.x0, warped.y0, warped.width, warped.height) == (-1000, 3000, 3, 3)


def test_cell_centres_on_shared_boundary_are_assigned_to_one_district(spark):
    corners = [(-2500, -2500), (2500, -2500), (2500, 2500), (-2500, 2500)]
    lower, upper = (
        [{"x": float(corners[n][0]), "y": float(corners[n][1])} for n in (0, m, 2, 0)]
        for m in (1, 3)
    )
    cells = district_grid_cells(
        make_df(
            spark,
            "districts",
            [make_district("a", [lower]), make_district("b", [upper])],
        )
    )
    assert sorted(row[:2] for row in cells.collect()) == [
        (col, row) for col in range(-3, 2) for row in range(-3, 2)
    ]


def test_add_tile_metadata_avoids_partition_skew_for_single_mosaic(spark):
    mosaic = make_df(
        spark,
        "rasters",
        [make_header(1, [[0]], width=16_384, height=16_384, domain="landuse")],
    )
    offsets = range(0, 16_384, 1024)
    tiles = make_df(
        spark,
        "raster_tiles",
        [(1, 1, top, left, 1, [1.0]) for top in offsets for left in offsets],
    )
    with plain_shuffles(spark):
        assert (
            add_tile_metadata(tiles, mosaic).count() == 256
            and largest_partition_fraction(add_tile_metadata(tiles, mosaic)) < 0.3
        )
