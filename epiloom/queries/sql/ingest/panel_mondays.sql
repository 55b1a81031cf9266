-- The weeks that the panel covers by default.
SELECT unnest(generate_series(DATE '2020-12-21', DATE '2024-03-25', INTERVAL 7 DAY))::DATE AS epi_week_start
