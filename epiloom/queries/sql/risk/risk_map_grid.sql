SELECT (1000 * grid_col + 500)::DOUBLE AS x, (1000 * grid_row + 500)::DOUBLE AS y, risk_score::FLOAT AS risk_score
FROM {{ cells_in_districts }} JOIN {{ risk_map_properties }} USING (ubigeo)
