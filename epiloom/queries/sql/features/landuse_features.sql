SELECT ubigeo, epi_week_start, eco_edge_index, anthropogenic_pressure, social_vulnerability
FROM {{ panel_features }}
