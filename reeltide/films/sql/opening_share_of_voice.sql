WITH leads AS (SELECT * FROM ${lead_entries}),
in_opening AS (
    SELECT released_at, movie_title, count(*) AS reviews, count(rating) AS rated,
           coalesce(sum(rating), 0) AS rating_sum
    FROM (SELECT DISTINCT released_at FROM leads)
    JOIN ${normalize_reviews} ON review_time BETWEEN released_at AND released_at + INTERVAL 14 DAY
    WHERE movie_title IS NOT NULL
    GROUP BY ALL
), market AS (
    SELECT released_at, sum(reviews)::BIGINT AS reviews, sum(rated) AS rated,
           sum(rating_sum) AS rating_sum
    FROM in_opening GROUP BY released_at
)
SELECT l.movie_title, coalesce(o.reviews, 0) AS own_reviews,
       coalesce(m.reviews, 0) AS market_reviews, own_reviews / m.reviews AS voice_share,
       (m.rating_sum - coalesce(o.rating_sum, 0)) / nullif(m.rated - coalesce(o.rated, 0), 0)
           AS rival_rating,
       (SELECT count(*) - 1 FROM leads r
        WHERE r.release_date BETWEEN l.release_date - 7 AND l.release_date + 7) AS rival_releases
FROM leads l
LEFT JOIN market m ON m.released_at = l.released_at
LEFT JOIN in_opening o ON o.released_at = l.released_at AND o.movie_title = l.movie_title
