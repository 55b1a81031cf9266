-- The current scores with the names of the three features that move each the most.
WITH named AS (
    SELECT ubigeo, disease, epi_week_start, list(feature ORDER BY position) AS names
    FROM {{ top_drivers }}
    GROUP BY ALL
)
SELECT *, coalesce(names, []) AS top_drivers
FROM {{ current_scores }} LEFT JOIN named USING (ubigeo, disease, epi_week_start)
