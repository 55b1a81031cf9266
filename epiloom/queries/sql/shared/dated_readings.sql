-- Every delivered station reading with its day, which is null if it cannot be read.
SELECT *,
    CASE WHEN regexp_matches(observed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(left(observed, 10) AS DATE) END AS day
FROM station_readings
