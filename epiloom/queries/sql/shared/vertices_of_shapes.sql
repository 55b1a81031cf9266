-- One row per vertex of the geometry in the including statement's `shapes`, with its positions counted from 0.
WITH polygons AS (
    SELECT * EXCLUDE (geometry), generate_subscripts(geometry, 1) - 1 AS polygon_no, unnest(geometry) AS polygon
    FROM shapes
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) - 1 AS ring_no, unnest(polygon) AS ring
    FROM polygons
)
SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) - 1 AS vertex_no, unnest(ring).x AS x, unnest(ring).y AS y
FROM rings
