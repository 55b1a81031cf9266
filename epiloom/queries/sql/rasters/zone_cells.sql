-- Every cell centre of every raster's grid that lies in a district, with its band 1 value if it has one.
WITH grid_rows AS (
    SELECT *, y0 + (cell_row + 0.5) * dy AS y
    FROM (SELECT DISTINCT srid, x0, y0, dx, dy, width, height, unnest(range(height)) AS cell_row FROM rasters)
), edges_beside_cells AS (
    SELECT *, unnest(range(width)) AS cell_col
    FROM grid_rows JOIN {{ district_edges }} USING (srid)
    WHERE y >= least(y1, y2) AND y < greatest(y1, y2)
), owners AS (
    SELECT srid, x0, y0, dx, dy, width, height, cell_row, cell_col, ubigeo
    FROM edges_beside_cells
    WHERE x0 + (cell_col + 0.5) * dx < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT raster_id, variable, obs_date, dx, dy, ubigeo, cell_row, cell_col, value::DOUBLE AS value
FROM rasters
JOIN owners USING (srid, x0, y0, dx, dy, width, height)
LEFT JOIN (FROM {{ raster_cells }} WHERE band = 1) USING (raster_id, cell_row, cell_col)
