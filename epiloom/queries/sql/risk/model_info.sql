SELECT disease, run_id, model_version, trained_on, nullif(oof_auc_roc, 'nan'::DOUBLE) AS oof_auc_roc,
    (SELECT max(epi_week_start) FROM risk_scores s WHERE s.disease = m.disease) AS latest_week,
    (SELECT max(published_at) FROM risk_scores s WHERE s.disease = m.disease) AS last_published_at,
    (SELECT count(DISTINCT ubigeo) FROM risk_scores s WHERE s.disease = m.disease AND s.run_id = m.run_id)
        AS districts_scored
FROM model_runs m
WHERE status = 'finished' AND task = 'classification' AND horizon_weeks = 4
QUALIFY row_number() OVER (PARTITION BY disease ORDER BY trained_on DESC, run_id DESC) = 1
