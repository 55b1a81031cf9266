SELECT ubigeo, epi_week_start, ndvi_trend_4w, ndvi_anomaly_z, lst_anomaly_z,
    water_area_lag4w, water_area_change_pct, defor_cumul_24w
FROM {{ panel_features }}
