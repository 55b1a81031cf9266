-- Every vertex of every sound map feature, in EPSG:32718.
WITH shapes AS (
    SELECT feature_id, layer, kind, geometry FROM {{ checked_features }} WHERE status = 'ok'
), points AS {{ vertices_of_shapes }}
FROM {{ projected_points }}
