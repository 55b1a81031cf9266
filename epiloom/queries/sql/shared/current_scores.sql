-- The highest revision of each score.
FROM {{ levelled_scores }}
QUALIFY row_number() OVER (PARTITION BY ubigeo, disease, epi_week_start ORDER BY revision DESC) = 1
