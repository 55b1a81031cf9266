SELECT column_name, low, high, count(*) AS violations,
    printf('%s: %d values outside [%.1f, %.1f]', column_name, count(*), low, high) AS message
FROM {{ panel_cells }}
JOIN {{ physical_ranges }} USING (column_name)
WHERE value < low OR value > high
GROUP BY column_name, low, high
