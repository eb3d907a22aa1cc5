-- The review log with the lexicon's score and verdict.
WITH texts AS (SELECT * FROM raw_reviews), lexicon AS (SELECT * FROM sentiment_lexicon)
SELECT * FROM ${scored_texts}
