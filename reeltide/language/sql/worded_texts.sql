-- The rows of `texts` with their tokens and words.
SELECT texts.*, tokens, words FROM texts JOIN ${split_texts} ON text = coalesce(review_contents, '')
