SELECT line_id, polarity FROM ${normalize_reviews}
