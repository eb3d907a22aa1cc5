WITH reviews AS (SELECT * FROM ${normalize_reviews})
SELECT * FROM ${feature_table}
