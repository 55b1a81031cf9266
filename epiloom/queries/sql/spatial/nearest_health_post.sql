WITH posts AS (
    FROM {{ feature_vertices }} WHERE layer = 'health_post' AND kind = 'Point'
), nearest AS (
    SELECT ubigeo, (
        SELECT min({'metres': sqrt(pow(x - centroid_x_m, 2) + pow(y - centroid_y_m, 2)), 'id': feature_id})
        FROM posts
    ) AS best
    FROM districts
)
SELECT ubigeo, best.id AS feature_id, best.metres / 1000 AS dist_healthcare_km
FROM nearest
