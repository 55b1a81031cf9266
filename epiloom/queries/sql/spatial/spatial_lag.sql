WITH around AS (
    SELECT own.ubigeo, own.epi_week_start, dst, other.* EXCLUDE (ubigeo, epi_week_start)
    FROM district_weeks own
    SEMI JOIN districts USING (ubigeo)
    LEFT JOIN {{ queen_weights }} ON src = own.ubigeo
    LEFT JOIN district_weeks other ON other.ubigeo = dst AND other.epi_week_start = own.epi_week_start
)
SELECT ubigeo, epi_week_start, count(dst) AS neighbours, avg(coalesce(COLUMNS('.*_cases'), 0)) AS "\0_spatial_lag"
FROM around
GROUP BY ubigeo, epi_week_start
