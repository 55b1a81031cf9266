-- Every edge of every district, once in degrees and once in metres.
WITH vertices AS (
    FROM {{ district_vertices }}
    UNION ALL BY NAME
    SELECT *, 32718 AS srid FROM {{ boundaries_export }}
)
SELECT srid, ubigeo, polygon_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
FROM vertices
WINDOW ring AS (PARTITION BY srid, ubigeo, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
