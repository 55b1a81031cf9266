-- The ROC area comes from the rank sum of the positives, and precision from each positive's own rank.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY disease ORDER BY score DESC) AS hit_rate
    FROM {{ scored_samples }}
    WINDOW rising AS (PARTITION BY disease ORDER BY score)
)
SELECT disease, count(*) AS n_samples, sum(label)::BIGINT AS n_positive,
    (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n_samples - n_positive), 0)
        AS auc_roc,
    if(n_positive < n_samples, avg(hit_rate) FILTER (label = 1), NULL) AS average_precision,
    avg(pow(score - label, 2)) AS brier
FROM ranked
GROUP BY disease
