"""Review text analysis: sentiment scoring, lexicon maintenance and word statistics."""
