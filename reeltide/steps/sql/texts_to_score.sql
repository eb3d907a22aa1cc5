SELECT line_id, coalesce(review_contents, '') AS text FROM labelled_reviews
