WITH all_cells AS {{ raster_cells }}, scenes AS (
    SELECT raster_id, (
        SELECT c.raster_id
        FROM rasters c
        WHERE c.variable = 'ndvi_16d' AND c.scene = r.scene AND r.obs_date - c.obs_date BETWEEN 0 AND 15
        ORDER BY c.obs_date DESC, c.raster_id DESC
        LIMIT 1
    ) AS fallback_id
    FROM rasters r
    WHERE variable = 'ndvi'
), fallback AS (
    SELECT raster_id AS fallback_id, cell_row, cell_col, value FROM all_cells WHERE band = 1
)
SELECT raster_id, cell_row, cell_col, cloud.value AS cloud_pct, coalesce(cloud_pct > 50, false) AS cloudy,
    if(cloudy, fallback_id, NULL) AS composite_id, if(cloudy, fallback.value, own.value) AS ndvi
FROM scenes
JOIN (FROM all_cells WHERE band = 1) own USING (raster_id)
LEFT JOIN (FROM all_cells WHERE band = 2) cloud USING (raster_id, cell_row, cell_col)
LEFT JOIN fallback USING (fallback_id, cell_row, cell_col)
