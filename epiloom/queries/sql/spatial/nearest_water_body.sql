WITH shores AS (
    SELECT feature_id, kind, polygon_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
    FROM {{ feature_vertices }}
    WHERE layer = 'water_body' AND kind <> 'Point'
    WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
), centres AS (
    SELECT ubigeo, centroid_x_m AS x, centroid_y_m AS y FROM districts
), afloat AS (
    SELECT ubigeo
    FROM centres
    JOIN shores ON y >= least(y1, y2) AND y < greatest(y1, y2) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    WHERE kind <> 'LineString'
    GROUP BY ubigeo, feature_id, polygon_no
    HAVING count(*) % 2 = 1
)
SELECT ubigeo, CASE WHEN ubigeo IN (FROM afloat) THEN 0 ELSE (
    SELECT min(CASE
        WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt(pow(x - x1, 2) + pow(y - y1, 2))
        WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt(pow(x - x2, 2) + pow(y - y2, 2))
        ELSE abs((x - x1) * (y2 - y1) - (y - y1) * (x2 - x1)) / sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) END)
    FROM shores
) END / 1000 AS dist_river_km
FROM centres
