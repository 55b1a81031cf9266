-- The three numbers of scenario_risk are these to four decimals, where an exact half may fall either way.
WITH asked AS (
    SELECT *, coalesce(deforestation_delta_pct, 0) AS d, coalesce(temp_anomaly_delta_c, 0) AS t,
        coalesce(precip_delta_pct, 0) AS p
    FROM api_requests
    WHERE endpoint = 'scenario'
), baselines AS (
    SELECT ubigeo, arg_max(risk_score, epi_week_start) AS baseline_risk
    FROM {{ current_scores }}
    WHERE disease = 'dengue' AND risk_score IS NOT NULL
    GROUP BY ubigeo
)
SELECT request_id, ubigeo, baseline_risk,
    least(greatest(baseline_risk - 0.001 * d + 0.04 * t + 0.0005 * p, 0), 1) AS scenario_risk,
    scenario_risk - baseline_risk AS risk_delta,
    [printf('Deforestation change (%+.1f%%) contributes %.4f to risk delta', d, 0 - 0.001 * d),
        printf('Temperature anomaly change (%+.2f°C) contributes %.4f to risk delta', t, 0.04 * t + 0)] AS explanation
FROM asked JOIN baselines USING (ubigeo)
WHERE d BETWEEN -100 AND 200 AND p BETWEEN -100 AND 200 AND t BETWEEN -5 AND 5
    AND coalesce(horizon_weeks, 4) BETWEEN 1 AND 12
