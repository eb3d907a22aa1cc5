-- Counts and sums per title and calendar day.
SELECT movie_title, review_time::DATE AS review_date, count(*) AS reviews,
       count(rating) AS rated, sum(rating) AS rating_sum, sum(polarity) AS net
FROM ${normalize_reviews}
WHERE movie_title IS NOT NULL AND review_time IS NOT NULL
GROUP BY ALL
