SELECT request_id, asked.ubigeo, reference_date, epi_week_start,
    temp_mean_c, temp_anomaly_z, precip_cumul_30d, ndvi_mean, defor_cumul_24w, dengue_cases_lag2w, risk_index
FROM (FROM api_requests WHERE endpoint = 'features') asked
ASOF LEFT JOIN {{ scored_panel }} known ON asked.ubigeo = known.ubigeo AND reference_date >= epi_week_start
