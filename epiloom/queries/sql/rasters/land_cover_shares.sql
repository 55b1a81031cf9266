SELECT raster_id, ubigeo, obs_date, count(*) AS valid_cells,
    100 * avg((value = 1)::INT) AS forest_cover_pct, 100 * avg((value = 2)::INT) AS agri_pct,
    100 * avg((value = 3)::INT) AS mining_pct, 100 * avg((value = 4)::INT) AS urban_pct
FROM {{ zone_cells }}
WHERE variable = 'land_cover' AND value IS NOT NULL
GROUP BY ALL
