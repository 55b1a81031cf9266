-- A centre lies in a district if a ray to its right crosses an odd number of the district's edges.
WITH borders AS (
    FROM {{ district_edges }} WHERE srid = 32718
), box_columns AS (
    SELECT ubigeo, polygon_no,
        unnest(range((min(x1) / 1000)::INT - 1, (max(x1) / 1000)::INT + 2)) AS grid_col,
        range((min(y1) / 1000)::INT - 1, (max(y1) / 1000)::INT + 2) AS grid_rows
    FROM borders
    GROUP BY ubigeo, polygon_no
), candidates AS (
    SELECT *, 1000 * grid_col + 500 AS x, 1000 * grid_row + 500 AS y
    FROM (SELECT ubigeo, polygon_no, grid_col, unnest(grid_rows) AS grid_row FROM box_columns)
)
SELECT grid_col, grid_row, ubigeo
FROM candidates JOIN borders USING (ubigeo, polygon_no)
WHERE y >= least(y1, y2) AND y < greatest(y1, y2) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
GROUP BY ALL
HAVING count(*) % 2 = 1
