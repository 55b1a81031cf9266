WITH figures AS (
    FROM district_years UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (ubigeo, ref_year))))
), anchors AS (
    SELECT ubigeo, name, make_date(ref_year, 1, 1) AS day, value
    FROM figures
    WHERE NOT isnan(value) AND (name <> 'population' OR value > 0)
), wanted AS (
    FROM (SELECT DISTINCT ubigeo, name FROM figures), {{ panel_mondays }}
), found AS (
    SELECT w.*, (w.epi_week_start - a.day) / (b.day - a.day) AS share,
        if(w.name = 'population', a.value * pow(b.value / a.value, share), a.value + share * (b.value - a.value))
            AS interpolated,
        coalesce(interpolated, a.value, b.value) AS figure
    FROM wanted w
    ASOF LEFT JOIN anchors a ON w.ubigeo = a.ubigeo AND w.name = a.name AND w.epi_week_start >= a.day
    ASOF LEFT JOIN anchors b ON w.ubigeo = b.ubigeo AND w.name = b.name AND w.epi_week_start < b.day
)
FROM found PIVOT (
    max(figure) FOR name IN (
        'population', 'poverty_pct', 'water_access_hh_pct', 'literacy_pct',
        'forest_cover_pct', 'agri_pct', 'mining_pct', 'urban_pct')
    GROUP BY ubigeo, epi_week_start
)
