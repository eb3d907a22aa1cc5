WITH reviews AS (SELECT * FROM ${normalize_reviews})
SELECT movie_title, f.reviews, COLUMNS('^positive_ratio_'), COLUMNS('^rating_')
FROM ${title_features} f
