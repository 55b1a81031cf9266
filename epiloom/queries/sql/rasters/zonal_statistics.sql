SELECT raster_id, ubigeo, avg(value) AS mean, stddev_pop(value) AS std, min(value) AS min, max(value) AS max,
    count(value) AS count
FROM {{ zone_cells }}
GROUP BY ALL
