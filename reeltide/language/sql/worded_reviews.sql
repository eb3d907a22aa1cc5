-- The typed reviews with their tokens and words.
WITH texts AS (SELECT * FROM ${normalize_reviews})
SELECT * FROM ${worded_texts}
