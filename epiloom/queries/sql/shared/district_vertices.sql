-- Every vertex of every district, in degrees.
WITH shapes AS (FROM districts)
FROM {{ vertices_of_shapes }}
