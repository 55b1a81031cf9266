SELECT row_number() OVER (ORDER BY risk_score DESC, ubigeo, disease) AS position, *
FROM {{ latest_alerts }}
QUALIFY position <= 50
