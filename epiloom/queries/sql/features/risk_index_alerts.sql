SELECT ubigeo, epi_week_start, risk_index, alert_level,
    [entry.name FOR entry IN list_sort([
        {'part': -0.30 * climate_score, 'name': 'climate_score'},
        {'part': -0.25 * habitat_score, 'name': 'habitat_score'},
        {'part': -0.25 * epi_score, 'name': 'epi_score'},
        {'part': -0.20 * social_score, 'name': 'social_score'}
    ])[1:3]] AS top_drivers
FROM {{ levelled_index }}
WHERE alert_level IS NOT NULL
