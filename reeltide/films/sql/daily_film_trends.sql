SELECT movie_title, review_date, reviews,
       (sum(reviews) OVER last_7)::BIGINT AS reviews_7d,
       sum(rating_sum) OVER last_7 / sum(rated) OVER last_7 AS rating_7d,
       sum(net) OVER last_7 / sum(reviews) OVER last_7 AS positive_ratio_7d,
       (sum(reviews) OVER (PARTITION BY movie_title ORDER BY review_date))::BIGINT AS reviews_to_date
FROM ${review_days}
WINDOW last_7 AS (PARTITION BY movie_title ORDER BY review_date RANGE INTERVAL 6 DAY PRECEDING)
