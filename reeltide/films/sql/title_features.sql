-- The eight features per title of `reviews`, which the including statement defines.
SELECT * FROM (
    SELECT movie_title, count(*) AS reviews,
           avg(polarity::DOUBLE) AS positive_ratio_total, avg(rating) AS rating_total
    FROM reviews WHERE movie_title IS NOT NULL GROUP BY movie_title
) LEFT JOIN (
    SELECT movie_title,
           avg(polarity::DOUBLE) FILTER (early) AS positive_ratio_before_release,
           avg(polarity::DOUBLE) FILTER (week_1) AS positive_ratio_one_week_after_release,
           avg(polarity::DOUBLE) FILTER (week_2) AS positive_ratio_two_week_after_release,
           avg(rating) FILTER (early) AS rating_before_release,
           avg(rating) FILTER (week_1) AS rating_one_week_after_release,
           avg(rating) FILTER (week_2) AS rating_two_week_after_release
    FROM (
        SELECT movie_title, rating, polarity,
               review_time < release_date AS early,
               review_time <= release_date + INTERVAL 7 DAY AS week_1,
               review_time <= release_date + INTERVAL 14 DAY AS week_2
        FROM reviews JOIN ${dated_catalog} USING (movie_title)
    )
    GROUP BY movie_title
) USING (movie_title)
