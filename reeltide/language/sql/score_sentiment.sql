SELECT line_id, valence_tokens, compound FROM ${scored_labelled_reviews}
