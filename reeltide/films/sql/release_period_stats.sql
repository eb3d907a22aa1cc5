SELECT movie_title,
       CASE WHEN review_time IS NULL THEN 'undated'
            WHEN review_time < released_at THEN 'before'
            WHEN review_time <= released_at + INTERVAL 7 DAY THEN 'week_1'
            WHEN review_time <= released_at + INTERVAL 14 DAY THEN 'week_2'
            ELSE 'later' END AS period,
       count(*) AS reviews, count(rating) AS rated,
       count(*) FILTER (polarity = 1) AS positive, count(*) FILTER (polarity = -1) AS negative,
       avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(rating)) AS rating_stderr
FROM ${normalize_reviews} JOIN ${lead_entries} USING (movie_title)
GROUP BY ALL
