SELECT movie_title, count(*) AS rated,
       quantile_cont(rating, 0.25) AS q1_rating,
       quantile_cont(rating, 0.5) AS median_rating,
       quantile_cont(rating, 0.75) AS q3_rating,
       avg((rating <= 1)::INT) AS low_share, avg((rating >= 10)::INT) AS high_share,
       round(nullif(corr(rating, polarity), 'NaN'), 9) AS label_correlation
FROM ${normalize_reviews}
WHERE movie_title IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_title
