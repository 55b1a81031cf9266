WITH newest AS (
    FROM (SELECT DISTINCT * FROM stored_forecasts)
    QUALIFY rank() OVER (PARTITION BY ubigeo, disease ORDER BY origin_week DESC, forecast_id DESC) = 1),
asked AS (
    SELECT request_id, ubigeo, coalesce(disease, 'dengue') AS disease, coalesce(horizon_weeks, 4) AS horizon_weeks
    FROM api_requests
    WHERE endpoint = 'forecast' AND request_id IN (SELECT request_id FROM {{ request_validation }} WHERE is_valid))
SELECT request_id, ubigeo, disease, origin_week, district_name, week_offset, outbreak_probability,
    ci_80_lower, ci_80_upper, ci_95_lower, ci_95_upper, expected_cases, model_version, generated_at
FROM asked JOIN newest USING (ubigeo, disease) JOIN districts USING (ubigeo)
WHERE week_offset <= horizon_weeks
