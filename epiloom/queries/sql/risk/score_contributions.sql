-- One row per current score and complete entry of its explanation.
FROM (SELECT ubigeo, disease, epi_week_start, unnest(drivers, recursive := true) FROM {{ current_scores }})
WHERE feature IS NOT NULL AND NOT isnan(contribution)
