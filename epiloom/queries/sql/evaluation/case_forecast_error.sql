SELECT outcomes.disease, run_id, model_version, count(*) AS n_samples, avg(abs(expected_cases - cases_t4)) AS mae
FROM {{ score_outcomes }} outcomes
LEFT JOIN model_runs USING (run_id)
WHERE expected_cases IS NOT NULL
GROUP BY ALL
