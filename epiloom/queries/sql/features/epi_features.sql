SELECT ubigeo, epi_week_start, COLUMNS('_cases_|_incidence_')
FROM {{ panel_features }}
