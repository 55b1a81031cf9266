SELECT DISTINCT reading_id, station_id, day AS obs_date, isoyear(day) AS epi_year, week(day) AS epi_week,
    date_trunc('week', day)::DATE AS epi_week_start, strftime(day, '%G-W%V') AS week_label
FROM {{ dated_readings }}
