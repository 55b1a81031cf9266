-- Every delivered score with NaN as null, its alert level, and that level's rank from 0 to 3.
SELECT *,
    CASE WHEN risk_score >= 0.8 THEN 3 WHEN risk_score >= 0.65 THEN 2 WHEN risk_score >= 0.4 THEN 1 ELSE 0 END
        AS level_rank,
    ['warning', 'alert', 'critical'][level_rank] AS alert_level
FROM (
    SELECT * REPLACE (
        nullif(risk_score, 'nan'::DOUBLE) AS risk_score, nullif(expected_cases, 'nan'::DOUBLE) AS expected_cases)
    FROM risk_scores
)
