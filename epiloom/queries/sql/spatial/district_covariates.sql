SELECT ubigeo, elevation_m, slope_deg, dist_healthcare_km, dist_river_km
FROM {{ terrain_medians }}
JOIN {{ nearest_health_post }} USING (ubigeo)
JOIN {{ nearest_water_body }} USING (ubigeo)
