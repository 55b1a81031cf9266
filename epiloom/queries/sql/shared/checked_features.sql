-- Every map feature with its JSON, geometry type (kind), geometry, flat list of points and status.
WITH objects AS (
    SELECT feature_id, layer, CASE WHEN json_valid(geojson) AND ltrim(geojson) LIKE '{%' THEN geojson END AS feature
    FROM map_features
), nested AS (
    SELECT *, feature ->> '$.geometry.type' AS kind,
        list_position(['MultiPolygon', 'Polygon', 'LineString', 'Point'], kind) - 1 AS wraps,
        try_cast((repeat('[', wraps) || (feature ->> '$.geometry.coordinates') || repeat(']', wraps))::JSON
            AS DOUBLE[][][][]) AS coordinates
    FROM objects
), typed AS (
    SELECT *, [[[{'x': p[1], 'y': p[2]} FOR p IN ring] FOR ring IN polygon] FOR polygon IN coordinates] AS geometry,
        flatten(flatten(geometry)) AS points
    FROM nested
)
SELECT *,
    CASE WHEN feature IS NULL THEN 'unreadable'
        WHEN coalesce(len(points), 0) = 0 THEN 'no_geometry'
        WHEN list_bool_or([abs(p.x) > 180 OR abs(p.y) > 90 FOR p IN points]) THEN 'bad_position'
        ELSE 'ok' END AS status
FROM typed
