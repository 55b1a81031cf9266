WITH panel AS {{ clean_panel }}, raw_scores AS (
    SELECT * REPLACE (list_avg([dengue_incidence_100k, dengue_cases_ma4w]) AS epi_raw)
    FROM {{ raw_scores_of_panel }}
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_raw$|^lepto_|^malaria_(cases|incidence)_'))
FROM {{ index_of_raw_scores }}
