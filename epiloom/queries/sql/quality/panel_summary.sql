SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE district_weeks)) AS column_count,
    count(DISTINCT ubigeo) AS district_count
FROM district_weeks
