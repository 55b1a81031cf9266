-- The weekly panel with NaN as null.
SELECT ubigeo, epi_week_start,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (ubigeo, epi_week_start)))
        THEN COLUMNS(* EXCLUDE (ubigeo, epi_week_start)) END
FROM district_weeks
