-- An alert lies in a district if a ray to its right crosses an odd number of the district's edges.
WITH placed AS (
    SELECT alert_id, detected_on, area_ha, ubigeo
    FROM (SELECT DISTINCT * FROM forest_alerts)
    JOIN {{ district_edges }}
        ON lat >= least(y1, y2) AND lat < greatest(y1, y2) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)
    WHERE srid = 4326 AND detected_on IS NOT NULL
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT ubigeo, date_trunc('week', detected_on)::DATE AS epi_week_start, count(*) AS alerts,
    sum(area_ha) FILTER (NOT isnan(area_ha)) AS deforestation_ha
FROM placed
GROUP BY ALL
