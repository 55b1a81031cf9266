-- The including statement's `panel` with all features and the four raw scores.
SELECT *,
    list_avg([temp_anomaly_z, precip_cumul_30d, vpd_kpa]) AS climate_raw,
    list_avg([water_area_lag4w, defor_cumul_24w, eco_edge_index]) AS habitat_raw,
    list_avg([dengue_incidence_100k, dengue_cases_ma4w, malaria_incidence_100k, malaria_cases_ma4w,
        lepto_incidence_100k, lepto_cases_ma4w]) AS epi_raw,
    social_vulnerability AS social_raw
FROM {{ features_of_panel }}
