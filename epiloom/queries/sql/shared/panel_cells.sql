-- One row per panel row and measure, with its column_name and value.
FROM {{ clean_panel }}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ubigeo, epi_week_start))))
