WITH filled_panel AS (
    FROM {{ carried_cells }} PIVOT (
        max(filled) FOR column_name IN (
            'temp_mean_c', 'temp_max_c', 'temp_min_c', 'precip_mm', 'humidity_pct',
            'ndvi_mean', 'lst_day_c', 'surface_water_km2', 'deforestation_ha',
            'dengue_cases', 'malaria_cases', 'leptospirosis_cases', 'leishmaniasis_cases', 'bartonellosis_cases',
            'population', 'forest_cover_pct', 'agri_pct', 'mining_pct', 'urban_pct',
            'poverty_pct', 'water_access_hh_pct', 'literacy_pct', 'dist_healthcare_km')
        GROUP BY ubigeo, epi_week_start
    )
)
SELECT * REPLACE (
    dengue_cases::BIGINT AS dengue_cases, malaria_cases::BIGINT AS malaria_cases,
    leptospirosis_cases::BIGINT AS leptospirosis_cases, leishmaniasis_cases::BIGINT AS leishmaniasis_cases,
    bartonellosis_cases::BIGINT AS bartonellosis_cases, population::BIGINT AS population)
FROM filled_panel
