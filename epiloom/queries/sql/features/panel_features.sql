-- The whole panel with all features.
WITH panel AS {{ clean_panel }}
FROM {{ features_of_panel }}
