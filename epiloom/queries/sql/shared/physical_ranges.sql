-- What each weekly measure can physically be.
SELECT column_name, low::DOUBLE AS low, high::DOUBLE AS high
FROM (
    VALUES ('temp_mean_c', -10, 45), ('temp_max_c', -5, 50), ('temp_min_c', -20, 40),
        ('precip_mm', 0, 1500), ('humidity_pct', 0, 100), ('ndvi_mean', -0.2, 1), ('lst_day_c', -5, 65),
        ('dengue_cases', 0, 50000), ('malaria_cases', 0, 20000)
) AS ranges(column_name, low, high)
