WITH RECURSIVE elevated AS (
    FROM {{ current_scores }} SEMI JOIN districts USING (ubigeo) WHERE risk_score >= 0.4
), links AS (
    SELECT src, dst, disease, epi_week_start FROM {{ queen_weights }} JOIN elevated ON dst = ubigeo
), reached AS (
    SELECT ubigeo, disease, epi_week_start, ubigeo AS origin FROM elevated
    UNION
    SELECT dst, disease, epi_week_start, origin
    FROM reached JOIN links USING (disease, epi_week_start)
    WHERE src = ubigeo AND origin < dst
)
SELECT ubigeo, disease, epi_week_start, cluster_id,
    count(*) OVER cluster AS cluster_size, max(risk_score) OVER cluster AS cluster_max_risk
FROM (SELECT ubigeo, disease, epi_week_start, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN elevated USING (ubigeo, disease, epi_week_start)
WINDOW cluster AS (PARTITION BY disease, epi_week_start, cluster_id)
