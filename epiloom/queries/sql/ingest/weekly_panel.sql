WITH spine AS (
    SELECT ubigeo, epi_week_start FROM districts, {{ panel_mondays }}
), cases_by_disease AS (
    FROM {{ weekly_case_counts }} PIVOT (
        max(cases) AS cases FOR disease IN ('dengue', 'malaria', 'leptospirosis', 'leishmaniasis', 'bartonellosis')
        GROUP BY ubigeo, epi_week_start
    )
)
SELECT ubigeo, epi_week_start, temp_mean_c, temp_max_c, temp_min_c, precip_mm, humidity_pct,
    coalesce(COLUMNS('_cases$'), 0), if(alerts IS NULL, 0, deforestation_ha) AS deforestation_ha,
    population, poverty_pct, water_access_hh_pct, literacy_pct, forest_cover_pct, agri_pct, mining_pct, urban_pct
FROM spine
LEFT JOIN {{ station_weekly_climate }} USING (ubigeo, epi_week_start)
LEFT JOIN cases_by_disease USING (ubigeo, epi_week_start)
LEFT JOIN {{ weekly_deforestation }} USING (ubigeo, epi_week_start)
LEFT JOIN {{ annual_to_weekly }} USING (ubigeo, epi_week_start)
