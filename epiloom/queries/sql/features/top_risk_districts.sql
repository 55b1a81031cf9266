SELECT row_number() OVER (ORDER BY round(risk_index, 9) DESC, ubigeo) AS position,
    ubigeo, district_name, region, epi_week_start, risk_index, alert_level
FROM {{ levelled_index }}
LEFT JOIN districts USING (ubigeo)
WHERE epi_week_start = (SELECT max(epi_week_start) FROM district_weeks) AND risk_index IS NOT NULL
QUALIFY position <= 10
