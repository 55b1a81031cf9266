SELECT ubigeo, disease, epi_week_start, district_name, region, risk_score, alert_level,
    lag(alert_level) OVER series AS previous_level, top_drivers
FROM {{ explained_scores }} LEFT JOIN districts USING (ubigeo)
WHERE risk_score IS NOT NULL
WINDOW series AS (PARTITION BY ubigeo, disease ORDER BY epi_week_start)
QUALIFY level_rank > lag(level_rank, 1, 0) OVER series
