"""Word-level, review-level and film-level models trained on the reviews."""
