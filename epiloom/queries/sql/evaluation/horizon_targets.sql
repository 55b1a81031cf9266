WITH rates AS (
    SELECT *, cases / nullif(population, 0) * 100000 AS signed_rate, if(signed_rate < 0, 0, signed_rate) AS rate
    FROM {{ disease_weeks }}
)
SELECT ubigeo, disease, epi_week_start,
    lead(cases, 4) OVER series AS cases_t4,
    lead(cases, 8) OVER series AS cases_t8,
    lead(cases, 12) OVER series AS cases_t12,
    lead(rate, 4) OVER series AS incidence_t4,
    lead(rate, 8) OVER series AS incidence_t8,
    lead(rate, 12) OVER series AS incidence_t12
FROM rates
WINDOW series AS (PARTITION BY ubigeo, disease ORDER BY epi_week_start)
