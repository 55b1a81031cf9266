-- Ten times the 90th percentile is a whole number, so the comparison with it is done in integers.
WITH counts AS {{ disease_weeks }}, thresholds AS (
    SELECT ubigeo, disease, list(cases ORDER BY cases) AS sorted, 9 * (count(*) - 1) AS place,
        sorted[place // 10 + 1] * (10 - place % 10) + coalesce(sorted[place // 10 + 2], 0) * (place % 10) AS tenths
    FROM counts
    WHERE cases IS NOT NULL
    GROUP BY ubigeo, disease
)
SELECT ubigeo, disease, epi_week_start, tenths / 10 AS threshold,
    (10 * lead(cases, 4) OVER series >= tenths)::INT AS label_t4,
    (10 * lead(cases, 8) OVER series >= tenths)::INT AS label_t8,
    (10 * lead(cases, 12) OVER series >= tenths)::INT AS label_t12
FROM counts LEFT JOIN thresholds USING (ubigeo, disease)
WINDOW series AS (PARTITION BY ubigeo, disease ORDER BY epi_week_start)
