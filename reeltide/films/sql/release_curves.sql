SELECT d.movie_title, day_offset, count(line_id) AS reviews,
       avg(rating) AS mean_rating, avg(polarity) AS positive_ratio
FROM (SELECT *, unnest(range(-7, 29))::INT AS day_offset FROM ${lead_entries}) d
LEFT JOIN ${normalize_reviews} r
       ON r.movie_title = d.movie_title AND review_time <= released_at + to_days(day_offset)
GROUP BY ALL
