WITH elements AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) - 1 AS i, unnest(cells) AS stored
    FROM (SELECT DISTINCT * FROM raster_tiles)
)
SELECT raster_id, band, row0 + i // tile_width AS cell_row, col0 + i % tile_width AS cell_col, srid,
    x0 + (cell_col + 0.5) * dx AS x, y0 + (cell_row + 0.5) * dy AS y,
    CASE WHEN NOT isnan(stored) AND stored IS DISTINCT FROM nodata THEN stored END AS value
FROM elements JOIN rasters USING (raster_id)
