-- The panel's cells with what they are once gaps are filled: the last of the four values before, or else the next.
SELECT *,
    coalesce(value, lag(value, 1) OVER series, lag(value, 2) OVER series, lag(value, 3) OVER series,
        lag(value, 4) OVER series, lead(value) OVER series) AS filled
FROM {{ panel_cells }}
WINDOW series AS (PARTITION BY ubigeo, column_name ORDER BY epi_week_start)
