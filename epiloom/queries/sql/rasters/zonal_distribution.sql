WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY raster_id, ubigeo, value) AS n
    FROM {{ zone_cells }}
    WHERE value IS NOT NULL
)
SELECT raster_id, ubigeo, sum(value) AS value_sum, max(value) - min(value) AS value_range,
    median(value) AS median, quantile_cont(value, 0.9) AS percentile_90,
    first(value ORDER BY n DESC, value) AS majority, first(value ORDER BY n, value) AS minority,
    count(DISTINCT value) AS unique_values
FROM counted
GROUP BY raster_id, ubigeo
