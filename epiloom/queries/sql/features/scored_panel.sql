-- The whole panel with all features, raw scores, scores and the risk index.
WITH panel AS {{ clean_panel }}, raw_scores AS {{ raw_scores_of_panel }}
FROM {{ index_of_raw_scores }}
