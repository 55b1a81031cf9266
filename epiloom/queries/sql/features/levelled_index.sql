-- The scored panel with the alert level of its index.
SELECT *,
    CASE WHEN risk_index >= 0.8 THEN 'critical' WHEN risk_index >= 0.65 THEN 'alert'
        WHEN risk_index >= 0.4 THEN 'warning' END AS alert_level
FROM {{ scored_panel }}
