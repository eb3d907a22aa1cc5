WITH dated AS (
    SELECT words, review_time < released_at AS early
    FROM ${worded_reviews} JOIN ${lead_entries} USING (movie_title)
    WHERE review_time IS NOT NULL
), counted AS (
    SELECT word, count(*) FILTER (early) AS a, count(*) FILTER (NOT early) AS b
    FROM (SELECT early, unnest(list_distinct(words)) AS word FROM dated)
    GROUP BY word
)
SELECT word, a AS early_reviews, b AS late_reviews,
       ((a + 0.5) / ((SELECT count(*) FROM dated WHERE early) - a + 0.5))
           / ((b + 0.5) / ((SELECT count(*) FROM dated WHERE NOT early) - b + 0.5)) AS odds_ratio
FROM counted
WHERE a + b >= 10
