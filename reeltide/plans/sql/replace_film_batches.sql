SELECT link, position, batch_id, movie_title, review_contents, review_rating, review_timestamp
FROM ${flatten_review_batches}
WHERE batch_id IN (
    SELECT batch_id FROM review_batches WHERE reviews IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY crawled_at DESC, batch_id DESC) = 1
)
