WITH daily AS (
    SELECT ubigeo, obs_date, avg(ndvi) AS ndvi
    FROM {{ zone_cells }} JOIN {{ cloud_fallback }} USING (raster_id, cell_row, cell_col)
    WHERE raster_id IN (SELECT max(raster_id) FROM rasters GROUP BY scene, variable, obs_date)
        AND obs_date IS NOT NULL AND ndvi IS NOT NULL
    GROUP BY ALL
)
SELECT ubigeo, date_trunc('week', obs_date)::DATE AS epi_week_start, count(*) AS days, avg(ndvi) AS ndvi_mean
FROM daily
GROUP BY ALL
