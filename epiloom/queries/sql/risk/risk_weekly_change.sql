SELECT now.ubigeo, now.disease, now.epi_week_start, now.risk_score, now.alert_level,
    now.risk_score - earlier.risk_score AS change_vs_prev_week
FROM {{ current_scores }} now
LEFT JOIN {{ current_scores }} earlier
    ON earlier.ubigeo = now.ubigeo AND earlier.disease = now.disease AND earlier.epi_week_start = now.epi_week_start - 7
