WITH texts AS (SELECT * FROM labelled_reviews), lexicon AS (SELECT * FROM sentiment_lexicon),
pulls AS (
    SELECT movie_title, token, count(*) AS uses, sum(v) AS contribution,
           CASE WHEN sum(v) > 1e-6 THEN 'positive' WHEN sum(v) < -1e-6 THEN 'negative' END AS side
    FROM texts JOIN ${token_values} ON text = review_contents
    GROUP BY movie_title, token
)
SELECT movie_title, side,
       (row_number() OVER (
           PARTITION BY movie_title, side ORDER BY round(abs(contribution), 9) DESC, token
       ))::INT AS place,
       token, uses, contribution
FROM pulls
WHERE movie_title IS NOT NULL AND side IS NOT NULL
QUALIFY place <= 3
