-- whole_z is n times the deviation from the week's mean: a whole number, so its sign is exact.
WITH every_week AS (
    SELECT ubigeo, epi_week_start FROM districts, (SELECT DISTINCT epi_week_start FROM district_weeks)
), weeks AS (
    SELECT ubigeo, epi_week_start, coalesce(dengue_cases, 0) AS x, count(*) OVER week AS n,
        x - avg(x) OVER week AS z, n * x - sum(x) OVER week AS whole_z, n * var_pop(x) OVER week AS squares
    FROM every_week LEFT JOIN district_weeks USING (ubigeo, epi_week_start)
    WINDOW week AS (PARTITION BY epi_week_start)
), around AS (
    SELECT src AS ubigeo, epi_week_start, avg(x) AS lag, avg(z) AS g, sum(whole_z) > 0 AS high
    FROM {{ queen_weights }} JOIN weeks ON dst = weeks.ubigeo
    GROUP BY ALL
)
SELECT ubigeo, epi_week_start, coalesce(lag, 0) AS dengue_cases_spatial_lag,
    (n - 1) * z * coalesce(g, 0) / nullif(squares, 0) AS moran_local_i,
    CASE WHEN squares = 0 THEN NULL WHEN whole_z > 0 AND high THEN 1 WHEN high THEN 2 WHEN whole_z > 0 THEN 4
        ELSE 3 END AS moran_quadrant
FROM weeks
SEMI JOIN district_weeks USING (ubigeo, epi_week_start)
LEFT JOIN around USING (ubigeo, epi_week_start)
