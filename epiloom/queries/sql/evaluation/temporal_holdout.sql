SELECT ubigeo, epi_week_start, (max(epi_week_start) OVER () - INTERVAL 6 MONTH)::DATE AS cutoff,
    if(epi_week_start > cutoff, 'holdout', 'train') AS split
FROM district_weeks
