-- The current scores whose case count four rows later is known.
FROM {{ current_scores }}
JOIN {{ outbreak_labels }} USING (ubigeo, disease, epi_week_start)
JOIN {{ horizon_targets }} USING (ubigeo, disease, epi_week_start)
WHERE cases_t4 IS NOT NULL
