WITH films AS (
    SELECT movie_title, distributor,
           avg(rating) FILTER (review_time < released_at) AS early,
           avg(rating) FILTER (review_time BETWEEN released_at AND released_at + INTERVAL 14 DAY)
               AS opening
    FROM ${normalize_reviews} JOIN ${lead_entries} USING (movie_title)
    GROUP BY ALL
)
SELECT distributor, count(*) AS films, avg(early) AS rating_before, avg(opening) AS rating_after,
       count(*) FILTER (round(early - opening, 6) >= 1) AS films_dropped
FROM films
WHERE early IS NOT NULL AND opening IS NOT NULL
GROUP BY distributor
