-- The panel's counts with one row per disease.
SELECT ubigeo, replace(name, '_cases', '') AS disease, epi_week_start, cases, population
FROM district_weeks UNPIVOT INCLUDE NULLS (cases FOR name IN (COLUMNS('_cases$')))
