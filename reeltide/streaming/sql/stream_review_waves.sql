WITH gaps AS (
    SELECT *, review_time - INTERVAL 6 HOUR
                  > lag(review_time) OVER (PARTITION BY movie_title ORDER BY review_time) AS apart
    FROM ${normalize_reviews}
    WHERE movie_title IS NOT NULL AND review_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY movie_title ORDER BY review_time) AS wave_no
    FROM gaps
)
SELECT movie_title, min(review_time) AS wave_start, max(review_time) AS wave_end,
       count(*) AS reviews, avg(rating) AS mean_rating, avg(polarity) AS positive_ratio
FROM numbered
GROUP BY movie_title, wave_no
HAVING count(*) >= 3
