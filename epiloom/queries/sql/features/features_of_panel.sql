-- The including statement's `panel` with all features.
WITH prepared AS (
    SELECT *, row_number() OVER series AS place, last_value(surface_water_km2 IGNORE NULLS) OVER series AS water,
        0.6108 * exp(17.27 * temp_mean_c / (temp_mean_c + 237.3)) * (1 - humidity_pct / 100) AS deficit,
        [if(cases / nullif(population, 0) < 0, 0, cases / nullif(population, 0) * 100000)
            FOR cases IN [dengue_cases, malaria_cases, leptospirosis_cases]] AS rates,
        forest_cover_pct * agri_pct / 100 AS edge,
        0.35 * (poverty_pct - avg(poverty_pct) OVER ()) / (stddev_samp(poverty_pct) OVER () + 1e-9)
        - 0.30 * (water_access_hh_pct - avg(water_access_hh_pct) OVER ())
            / (stddev_samp(water_access_hh_pct) OVER () + 1e-9)
        - 0.20 * (literacy_pct - avg(literacy_pct) OVER ()) / (stddev_samp(literacy_pct) OVER () + 1e-9)
        + 0.15 * (dist_healthcare_km - avg(dist_healthcare_km) OVER ())
            / (stddev_samp(dist_healthcare_km) OVER () + 1e-9) AS hardship
    FROM panel
    WINDOW series AS (PARTITION BY ubigeo ORDER BY epi_week_start)
), with_change AS (
    SELECT *, nullif(100 * (water / lag(water, 4) OVER series - 1), 'nan'::DOUBLE) AS change
    FROM prepared
    WINDOW series AS (PARTITION BY ubigeo ORDER BY epi_week_start)
)
SELECT * EXCLUDE (place, water, deficit, rates, edge, hardship, change),
    lag(temp_mean_c, 1) OVER series AS temp_mean_lag1w,
    lag(temp_mean_c, 2) OVER series AS temp_mean_lag2w,
    lag(temp_mean_c, 4) OVER series AS temp_mean_lag4w,
    lag(temp_mean_c, 8) OVER series AS temp_mean_lag8w,
    lag(precip_mm, 1) OVER series AS precip_lag1w,
    lag(precip_mm, 2) OVER series AS precip_lag2w,
    lag(precip_mm, 4) OVER series AS precip_lag4w,
    lag(precip_mm, 8) OVER series AS precip_lag8w,
    sum(precip_mm) OVER (series ROWS 1 PRECEDING) AS precip_cumul_15d,
    sum(precip_mm) OVER (series ROWS 3 PRECEDING) AS precip_cumul_30d,
    sum(precip_mm) OVER (series ROWS 7 PRECEDING) AS precip_cumul_60d,
    (temp_mean_c - avg(temp_mean_c) OVER district) / (stddev_samp(temp_mean_c) OVER district + 1e-9) AS temp_anomaly_z,
    place - coalesce(max(place) FILTER (precip_mm IS NULL OR precip_mm >= 5) OVER series, 0) AS dry_spell_weeks,
    if(deficit < 0, 0, deficit) AS vpd_kpa,

    CASE WHEN place > 1 AND count(ndvi_mean) OVER (series ROWS 3 PRECEDING) = least(place, 4)
        THEN regr_slope(ndvi_mean, place) OVER (series ROWS 3 PRECEDING) END AS ndvi_trend_4w,
    (ndvi_mean - avg(ndvi_mean) OVER district) / (stddev_samp(ndvi_mean) OVER district + 1e-9) AS ndvi_anomaly_z,
    (lst_day_c - avg(lst_day_c) OVER district) / (stddev_samp(lst_day_c) OVER district + 1e-9) AS lst_anomaly_z,
    lag(surface_water_km2, 4) OVER series AS water_area_lag4w,
    CASE WHEN change < -100 THEN -100 WHEN change > 1000 THEN 1000 ELSE change END AS water_area_change_pct,
    sum(deforestation_ha) OVER (series ROWS 23 PRECEDING) AS defor_cumul_24w,

    lag(dengue_cases, 1) OVER series AS dengue_cases_lag1w,
    lag(dengue_cases, 2) OVER series AS dengue_cases_lag2w,
    lag(dengue_cases, 4) OVER series AS dengue_cases_lag4w,
    lag(dengue_cases, 8) OVER series AS dengue_cases_lag8w,
    rates[1] AS dengue_incidence_100k,
    lag(rates[1], 4) OVER series AS dengue_incidence_lag4w,
    avg(dengue_cases) OVER (series ROWS 3 PRECEDING) AS dengue_cases_ma4w,

    lag(malaria_cases, 1) OVER series AS malaria_cases_lag1w,
    lag(malaria_cases, 2) OVER series AS malaria_cases_lag2w,
    lag(malaria_cases, 4) OVER series AS malaria_cases_lag4w,
    lag(malaria_cases, 8) OVER series AS malaria_cases_lag8w,
    rates[2] AS malaria_incidence_100k,
    lag(rates[2], 4) OVER series AS malaria_incidence_lag4w,
    avg(malaria_cases) OVER (series ROWS 3 PRECEDING) AS malaria_cases_ma4w,

    lag(leptospirosis_cases, 1) OVER series AS lepto_cases_lag1w,
    lag(leptospirosis_cases, 2) OVER series AS lepto_cases_lag2w,
    lag(leptospirosis_cases, 4) OVER series AS lepto_cases_lag4w,
    lag(leptospirosis_cases, 8) OVER series AS lepto_cases_lag8w,
    rates[3] AS lepto_incidence_100k,
    lag(rates[3], 4) OVER series AS lepto_incidence_lag4w,
    avg(leptospirosis_cases) OVER (series ROWS 3 PRECEDING) AS lepto_cases_ma4w,

    CASE WHEN edge < 0 THEN 0 WHEN edge > 100 THEN 100 ELSE edge END AS eco_edge_index,
    0.4 * agri_pct + 0.4 * mining_pct + 0.2 * CASE
        WHEN forest_cover_pct < 0 THEN 100 WHEN forest_cover_pct > 100 THEN 0 ELSE 100 - forest_cover_pct
    END AS anthropogenic_pressure,
    CASE WHEN hardship < -3 THEN -3 WHEN hardship > 3 THEN 3 ELSE hardship END AS social_vulnerability
FROM with_change
WINDOW district AS (PARTITION BY ubigeo), series AS (PARTITION BY ubigeo ORDER BY epi_week_start)
