-- The known districts at warning level or above in the feed's latest week.
SELECT ubigeo, district_name, region, disease, epi_week_start, risk_score, alert_level, top_drivers, change_vs_prev_week
FROM {{ explained_scores }}
JOIN {{ risk_weekly_change }} USING (ubigeo, disease, epi_week_start, risk_score, alert_level)
JOIN districts USING (ubigeo)
WHERE risk_score >= 0.4 AND epi_week_start = (SELECT max(epi_week_start) FROM risk_scores)
