WITH pairs AS (
    SELECT DISTINCT a.ubigeo AS src, b.ubigeo AS dst
    FROM {{ district_vertices }} a JOIN {{ district_vertices }} b USING (x, y)
    WHERE src <> dst
)
SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree, 1 / degree AS weight
FROM pairs
