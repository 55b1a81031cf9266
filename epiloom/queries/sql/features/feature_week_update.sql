WITH until_week_9 AS (
    WITH panel AS (FROM {{ clean_panel }} WHERE epi_week_start <= DATE '2024-02-26'),
        raw_scores AS {{ raw_scores_of_panel }}
    FROM {{ index_of_raw_scores }}
), until_week_10 AS (
    WITH panel AS (FROM {{ clean_panel }} WHERE epi_week_start <= DATE '2024-03-04'),
        raw_scores AS {{ raw_scores_of_panel }}
    FROM {{ index_of_raw_scores }}
)
SELECT * EXCLUDE (
    temp_mean_c, temp_max_c, temp_min_c, precip_mm, humidity_pct,
    ndvi_mean, lst_day_c, surface_water_km2, deforestation_ha,
    dengue_cases, malaria_cases, leptospirosis_cases, leishmaniasis_cases, bartonellosis_cases, population,
    forest_cover_pct, agri_pct, mining_pct, urban_pct, poverty_pct, water_access_hh_pct, literacy_pct,
    dist_healthcare_km, climate_raw, habitat_raw, epi_raw, social_raw)
FROM (
    FROM until_week_9 WHERE epi_week_start = DATE '2024-02-26'
    UNION ALL
    FROM until_week_10 WHERE epi_week_start = DATE '2024-03-04'
)
