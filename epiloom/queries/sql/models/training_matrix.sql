SELECT ubigeo, epi_week_start,
    [coalesce(value, 0)
        FOR value IN [temp_mean_c, temp_anomaly_z, precip_cumul_30d, ndvi_mean, defor_cumul_24w, dengue_cases_lag2w]
    ] AS features,
    label_t4 AS outbreak_label
FROM {{ panel_features }} JOIN {{ outbreak_labels }} USING (ubigeo, epi_week_start)
WHERE disease = 'dengue' AND label_t4 IS NOT NULL
