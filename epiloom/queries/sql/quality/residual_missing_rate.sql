SELECT column_name, count(*) - count(value) AS missing_before, count(*) - count(filled) AS missing_after,
    100 * missing_after / count(*) AS residual_pct, avg(residual_pct) OVER () AS overall_residual_pct
FROM {{ carried_cells }}
GROUP BY column_name
