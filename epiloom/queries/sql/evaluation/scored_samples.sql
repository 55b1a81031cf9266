-- Each published outbreak probability with whether the outbreak came.
SELECT ubigeo, disease, epi_week_start, risk_score AS score, label_t4 AS label
FROM {{ score_outcomes }}
WHERE risk_score IS NOT NULL
