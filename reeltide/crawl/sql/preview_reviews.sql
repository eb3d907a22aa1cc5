SELECT movie_title,
       (row_number() OVER (PARTITION BY movie_title ORDER BY link, batch_id, position))::INT AS place,
       link, review_contents, review_rating, review_timestamp
FROM ${flatten_review_batches}
WHERE movie_title IS NOT NULL
QUALIFY place <= 2
