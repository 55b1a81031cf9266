WITH current_reports AS (
    SELECT * REPLACE (lower(trim(disease, ' ')) AS disease, lower(trim(classification, ' ')) AS classification)
    FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) = 1
)
SELECT ubigeo, disease, date_trunc('week', onset_date)::DATE AS epi_week_start,
    isoyear(onset_date) AS epi_year, week(onset_date) AS epi_week, sum(cases)::BIGINT AS cases,
    sum(if(classification = 'confirmed', cases, 0))::BIGINT AS confirmed_cases, count(*) AS reports
FROM current_reports
WHERE regexp_full_match(ubigeo, '[0-9]{6}') AND onset_date IS NOT NULL AND cases > 0
    AND classification IN ('confirmed', 'probable')
    AND disease IN ('dengue', 'malaria', 'leptospirosis', 'leishmaniasis', 'bartonellosis')
GROUP BY ALL
