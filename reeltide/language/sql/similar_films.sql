WITH counted AS (
    SELECT movie_title, word, count(*) AS uses
    FROM (SELECT movie_title, unnest(words) AS word FROM ${worded_reviews})
    WHERE movie_title IN (SELECT movie_title FROM film_catalog)
    GROUP BY movie_title, word
    QUALIFY sum(uses) OVER (PARTITION BY movie_title) >= 100
), scored AS (
    SELECT *, uses * ln((SELECT count(DISTINCT movie_title) FROM counted)
                        / count(*) OVER (PARTITION BY word)) AS score
    FROM counted
), unit AS (
    SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY movie_title)) AS weight
    FROM scored WHERE score > 0
)
SELECT a.movie_title AS title_a, b.movie_title AS title_b, sum(a.weight * b.weight) AS cosine
FROM unit a JOIN unit b ON a.word = b.word AND a.movie_title < b.movie_title
GROUP BY ALL
HAVING cosine >= 0.2
