-- The columns of risk_map other than the Feature's text.
SELECT ubigeo, district_name, disease, '2024-W10' AS week, risk_score, alert_level, top_drivers
FROM {{ explained_scores }} JOIN districts USING (ubigeo)
WHERE epi_week_start = DATE '2024-03-04' AND disease = 'dengue' AND risk_score >= 0
