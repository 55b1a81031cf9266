WITH checks AS (
    SELECT epi_week_start, column_name, count(*) AS n, count(*) - count(value) AS missing,
        count(*) FILTER (value < low OR value > high) AS impossible
    FROM {{ panel_cells }}
    LEFT JOIN {{ physical_ranges }} USING (column_name)
    GROUP BY ALL
)
SELECT epi_week_start, strftime(epi_week_start, '%G-W%V') AS week_label, max(n) AS row_count,
    coalesce(list(column_name ORDER BY column_name) FILTER (20 * missing > n), []) AS incomplete_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (impossible > 0), []) AS violating_columns,
    sum(impossible)::BIGINT AS violations,
    bool_and(20 * missing <= n AND impossible = 0) AS passed
FROM checks
GROUP BY epi_week_start
