SELECT line_id, review_time FROM ${normalize_reviews}
