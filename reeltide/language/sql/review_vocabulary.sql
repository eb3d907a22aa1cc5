WITH texts AS (SELECT *, row_number() OVER () AS row_no FROM raw_reviews)
SELECT word, count(*) AS occurrences, count(DISTINCT row_no) AS review_rows,
       count(DISTINCT movie_title) AS films, kind AS lexicon_kind
FROM (SELECT row_no, movie_title, unnest(words) AS word FROM ${worded_texts})
LEFT JOIN sentiment_lexicon ON token = word
GROUP BY word, kind
