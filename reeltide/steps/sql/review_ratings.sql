SELECT line_id, rating FROM ${normalize_reviews}
