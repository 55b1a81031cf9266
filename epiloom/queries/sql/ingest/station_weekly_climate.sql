WITH current_readings AS (
    FROM {{ dated_readings }}
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY reading_id DESC) = 1
), daily AS (
    SELECT ubigeo, day, list(station_id) AS station_ids,
        avg(temp_mean_c) FILTER (temp_mean_c BETWEEN -10 AND 45) AS temp_mean_c,
        avg(temp_max_c) FILTER (temp_max_c BETWEEN -5 AND 50) AS temp_max_c,
        avg(temp_min_c) FILTER (temp_min_c BETWEEN -20 AND 40) AS temp_min_c,
        avg(precip_mm) FILTER (precip_mm BETWEEN 0 AND 1500) AS precip_mm,
        avg(humidity_pct) FILTER (humidity_pct BETWEEN 0 AND 100) AS humidity_pct
    FROM current_readings
    WHERE day IS NOT NULL AND ubigeo IS NOT NULL
    GROUP BY ubigeo, day
)
SELECT ubigeo, date_trunc('week', day)::DATE AS epi_week_start,
    avg(temp_mean_c) AS temp_mean_c, avg(temp_max_c) AS temp_max_c, avg(temp_min_c) AS temp_min_c,
    sum(precip_mm) AS precip_mm, avg(humidity_pct) AS humidity_pct,
    list_unique(flatten(list(station_ids))) AS stations, count(*) AS days
FROM daily
GROUP BY ALL
