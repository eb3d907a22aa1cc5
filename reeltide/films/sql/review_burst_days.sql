WITH days AS (
    SELECT movie_title, review_date, reviews,
           coalesce(sum(reviews) OVER (
               PARTITION BY movie_title ORDER BY review_date
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0)::BIGINT AS prior_week,
           rating_sum / rated AS day_rating,
           sum(rating_sum) OVER earlier / sum(rated) OVER earlier AS earlier_rating
    FROM ${review_days}
    WINDOW earlier AS (
        PARTITION BY movie_title ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *,
       CASE WHEN round(day_rating - earlier_rating, 6) <= -3 THEN 'bombing'
            WHEN round(day_rating - earlier_rating, 6) >= 3 THEN 'boosting'
            ELSE 'volume' END AS burst_kind
FROM days
WHERE reviews >= 5 AND 7 * reviews >= 3 * prior_week
