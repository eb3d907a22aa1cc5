WITH counted AS (
    SELECT movie_title, word, count(*) AS uses
    FROM (SELECT movie_title, unnest(words) AS word FROM ${worded_reviews})
    WHERE movie_title IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, uses * ln((SELECT count(DISTINCT movie_title) FROM counted)
                        / count(*) OVER (PARTITION BY word)) AS score
    FROM counted
)
SELECT movie_title,
       (row_number() OVER (PARTITION BY movie_title ORDER BY round(score, 6) DESC, word))::INT AS place,
       word, uses, score
FROM scored
WHERE score > 0
QUALIFY place <= 10
