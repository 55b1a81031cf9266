WITH borders AS (
    SELECT ubigeo, list_sort([[x1, y1], [x2, y2]]) AS ends
    FROM {{ district_edges }}
    WHERE srid = 4326 AND (x1 <> x2 OR y1 <> y2)
), pairs AS (
    SELECT DISTINCT a.ubigeo AS src, b.ubigeo AS dst
    FROM borders a JOIN borders b USING (ends)
    WHERE src <> dst
)
SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree, 1 / degree AS weight
FROM pairs
