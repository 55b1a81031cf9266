-- The including statement's `raw_scores` with each one scaled between its percentiles, and the risk index.
WITH scaled AS (
    SELECT *,
        (COLUMNS('(.*)_raw') - quantile_cont(COLUMNS('(.*)_raw'), 0.02) OVER ()) / (
            quantile_cont(COLUMNS('(.*)_raw'), 0.98) OVER () - quantile_cont(COLUMNS('(.*)_raw'), 0.02) OVER () + 1e-9
        ) AS "\1_scaled"
    FROM raw_scores
), clipped AS (
    SELECT * EXCLUDE (climate_scaled, habitat_scaled, epi_scaled, social_scaled),
        if(COLUMNS('(.*)_scaled') IS NULL, NULL, least(greatest(COLUMNS('(.*)_scaled'), 0), 1)) AS "\1_score"
    FROM scaled
)
SELECT *, 0.30 * climate_score + 0.25 * habitat_score + 0.25 * epi_score + 0.20 * social_score AS risk_index
FROM clipped
