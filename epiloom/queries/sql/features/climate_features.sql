SELECT ubigeo, epi_week_start, COLUMNS('^temp_mean_lag|^precip_lag|^precip_cumul'),
    temp_anomaly_z, dry_spell_weeks, vpd_kpa
FROM {{ panel_features }}
