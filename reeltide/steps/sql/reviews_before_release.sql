SELECT line_id, entry_id, movie_title, review_time, release_date
FROM ${reviews_with_catalog}
WHERE review_time < release_date
