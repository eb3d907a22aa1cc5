SELECT line_id, compound, verdict AS sentiment FROM ${scored_labelled_reviews}
