-- What weekly_skill_approx estimates.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM {{ scored_samples }}
    WINDOW rising AS (PARTITION BY disease, epi_week_start ORDER BY score)
)
SELECT disease, epi_week_start, count(*) AS n_samples, sum(label)::BIGINT AS n_positive,
    (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n_samples - n_positive), 0)
        AS auc_roc,
    avg(pow(score - label, 2)) AS brier
FROM ranked
GROUP BY disease, epi_week_start
