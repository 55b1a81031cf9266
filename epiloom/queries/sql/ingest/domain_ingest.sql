WITH landed AS (
    SELECT 'climatic' AS domain, 'station_readings' AS source, day FROM {{ dated_readings }}
    UNION ALL SELECT 'epidemiological', 'case_reports', onset_date FROM case_reports
    UNION ALL SELECT 'landuse', 'forest_alerts', detected_on FROM forest_alerts
    UNION ALL SELECT domain, 'rasters', obs_date FROM rasters
    UNION ALL SELECT domain, 'raster_tiles', obs_date FROM raster_tiles JOIN rasters USING (raster_id)
)
SELECT domain, source, date_trunc('week', day)::DATE AS epi_week_start,
    count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM landed
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
GROUP BY ALL
