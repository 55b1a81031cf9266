WITH cells AS (
    FROM (SELECT *, [temp_mean_c, temp_max_c, temp_min_c, precip_mm, humidity_pct] AS climate FROM {{ clean_panel }})
    UNPIVOT INCLUDE NULLS (value FOR name IN (temp_mean_c, temp_max_c, temp_min_c, precip_mm, humidity_pct))
), nearest AS (
    SELECT gap.ubigeo, gap.epi_week_start, gap.name, donor.value,
        round(5 * list_avg([pow(gap.climate[i] - donor.climate[i], 2) FOR i IN range(1, 6)]), 6) AS distance
    FROM cells gap JOIN cells donor USING (ubigeo, name)
    WHERE gap.value IS NULL AND donor.value IS NOT NULL AND distance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gap.ubigeo, gap.epi_week_start, gap.name ORDER BY distance, donor.epi_week_start) <= 5
), donations AS (
    SELECT ubigeo, epi_week_start, name, avg(value) AS donated FROM nearest GROUP BY ALL
), filled_cells AS (
    SELECT *, coalesce(value, donated, avg(value) OVER (PARTITION BY ubigeo, name)) AS filled
    FROM cells LEFT JOIN donations USING (ubigeo, epi_week_start, name)
)
FROM filled_cells PIVOT (
    max(filled) FOR name IN ('temp_mean_c', 'temp_max_c', 'temp_min_c', 'precip_mm', 'humidity_pct')
    GROUP BY ubigeo, epi_week_start
)
