SELECT line_id, entry_id, movie_title,
       floor(epoch(review_time - release_date::TIMESTAMP) / 86400)::INT AS day_offset,
       review_time < release_date AS before_release,
       review_time <= release_date + INTERVAL 7 DAY AS by_one_week,
       review_time <= release_date + INTERVAL 14 DAY AS by_two_weeks
FROM ${normalize_reviews} LEFT JOIN ${dated_catalog} USING (movie_title)
