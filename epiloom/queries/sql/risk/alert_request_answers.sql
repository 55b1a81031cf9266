SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY risk_score DESC, a.ubigeo, a.disease) AS position,
    a.ubigeo, a.disease, a.region, risk_score, a.alert_level
FROM api_requests r
JOIN {{ latest_alerts }} a
    ON coalesce(r.alert_level = a.alert_level, true)
    AND coalesce(r.region IN ('all', a.region), true)
    AND coalesce(r.disease = a.disease, true)
WHERE endpoint = 'alerts' AND coalesce(max_rows, 50) BETWEEN 1 AND 500
QUALIFY position <= coalesce(max_rows, 50)
