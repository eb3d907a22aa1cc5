SELECT * EXCLUDE review_contents FROM ${normalize_reviews}
