SELECT movie_title, review_contents, review_rating, review_timestamp FROM ${flatten_review_batches}
