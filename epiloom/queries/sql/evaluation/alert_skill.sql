WITH verdicts AS (
    SELECT disease, region, label, unnest(['warning', 'alert', 'critical']) AS alert_level,
        unnest([score >= 0.4, score >= 0.65, score >= 0.8]) AS raised
    FROM {{ scored_samples }} JOIN districts USING (ubigeo)
)
SELECT disease, region, alert_level,
    count(*) FILTER (raised AND label = 1) AS hits, count(*) FILTER (raised AND label = 0) AS false_alarms,
    count(*) FILTER (NOT raised AND label = 1) AS misses, count(*) FILTER (NOT raised AND label = 0) AS quiet,
    hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + misses, 0) AS recall
FROM verdicts
GROUP BY disease, region, alert_level
