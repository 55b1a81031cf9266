WITH real_weeks AS (
    SELECT day::DATE AS monday, printf('%04d-W%02d', isoyear(day), week(day)) AS week_label
    FROM generate_series(DATE '0001-01-01', DATE '9999-12-27', INTERVAL 7 DAY) AS days(day)
), checked AS (
    SELECT *, list_sort(list_filter([
        if(endpoint IN ('forecast', 'scenario', 'features')
            AND NOT coalesce(regexp_full_match(ubigeo, '[0-9]{6}'), false), 'ubigeo', NULL),
        if(endpoint IN ('risk_map', 'forecast', 'alerts')
            AND disease NOT IN ('dengue', 'malaria', 'leptospirosis', 'leishmaniasis', 'bartonellosis'),
            'disease', NULL),
        if(endpoint = 'risk_map' AND monday IS NULL, 'week_label', NULL),
        if(endpoint = 'risk_map' AND map_format NOT IN ('geojson', 'pmtiles', 'cog'), 'map_format', NULL),
        if(endpoint = 'risk_map' AND min_risk NOT BETWEEN 0 AND 1, 'min_risk', NULL),
        if(endpoint IN ('forecast', 'scenario') AND horizon_weeks NOT BETWEEN 1 AND 12, 'horizon_weeks', NULL),
        if(endpoint = 'alerts' AND alert_level NOT IN ('warning', 'alert', 'critical'), 'alert_level', NULL),
        if(endpoint = 'alerts' AND region NOT IN ('coast', 'sierra', 'amazon', 'all'), 'region', NULL),
        if(endpoint = 'alerts' AND max_rows NOT BETWEEN 1 AND 500, 'max_rows', NULL),
        if(endpoint = 'scenario' AND deforestation_delta_pct NOT BETWEEN -100 AND 200, 'deforestation_delta_pct', NULL),
        if(endpoint = 'scenario' AND precip_delta_pct NOT BETWEEN -100 AND 200, 'precip_delta_pct', NULL),
        if(endpoint = 'scenario' AND temp_anomaly_delta_c NOT BETWEEN -5 AND 5, 'temp_anomaly_delta_c', NULL),
        if(endpoint = 'features' AND reference_date IS NULL, 'reference_date', NULL)
    ], lambda name: name IS NOT NULL)) AS bad_fields
    FROM api_requests LEFT JOIN real_weeks USING (week_label)
)
SELECT request_id, endpoint, len(bad_fields) = 0 AS is_valid, bad_fields,
    if(endpoint = 'risk_map', monday, NULL) AS week_start
FROM checked
