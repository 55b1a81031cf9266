SELECT ubigeo, epi_week_start, climate_score, habitat_score, epi_score, social_score, risk_index
FROM {{ scored_panel }}
