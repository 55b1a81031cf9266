WITH heights AS (
    FROM {{ raster_cells }} WHERE band = 1
), terrain AS (
    SELECT ubigeo, c.value,
        (e.value::DOUBLE - w.value) / (2 * dx) AS eastward, (s.value::DOUBLE - n.value) / (2 * dy) AS southward
    FROM {{ zone_cells }} c
    LEFT JOIN heights e ON e.raster_id = c.raster_id AND e.cell_row = c.cell_row AND e.cell_col = c.cell_col + 1
    LEFT JOIN heights w ON w.raster_id = c.raster_id AND w.cell_row = c.cell_row AND w.cell_col = c.cell_col - 1
    LEFT JOIN heights s ON s.raster_id = c.raster_id AND s.cell_row = c.cell_row + 1 AND s.cell_col = c.cell_col
    LEFT JOIN heights n ON n.raster_id = c.raster_id AND n.cell_row = c.cell_row - 1 AND n.cell_col = c.cell_col
    WHERE variable = 'elevation_m' AND c.value IS NOT NULL
)
SELECT ubigeo, count(value) AS valid_cells, median(value) AS elevation_m,
    median(degrees(atan(sqrt(pow(eastward, 2) + pow(southward, 2))))) AS slope_deg
FROM districts LEFT JOIN terrain USING (ubigeo)
GROUP BY ubigeo
