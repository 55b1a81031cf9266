SELECT column_name, total_rows, total_rows - present AS missing_rows,
    missing_rows / total_rows AS missing_fraction, 20 * missing_rows > total_rows AS failed
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {{ clean_panel }})
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
