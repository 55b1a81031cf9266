WITH entries AS {{ score_contributions }}, totals AS (
    SELECT disease, feature, sum(abs(contribution)) AS total FROM entries GROUP BY ALL
), explained_rows AS (
    SELECT disease, count(DISTINCT (ubigeo, epi_week_start)) AS explained FROM entries GROUP BY ALL
)
SELECT disease,
    row_number() OVER (PARTITION BY disease ORDER BY round(total / explained, 9) DESC, feature) AS position,
    feature, total / explained AS importance
FROM totals JOIN explained_rows USING (disease)
QUALIFY position <= 30
