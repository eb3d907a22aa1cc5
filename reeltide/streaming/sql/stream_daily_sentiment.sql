SELECT movie_title, review_time::DATE AS review_date, count(*) AS reviews,
       count(*) FILTER (polarity = 1) AS positive, count(*) FILTER (polarity = -1) AS negative,
       avg(rating) AS mean_rating
FROM (SELECT * FROM ${typed_sightings}
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at) = 1)
WHERE movie_title IS NOT NULL AND crawled_at <= review_time + INTERVAL 7 DAY
GROUP BY ALL
