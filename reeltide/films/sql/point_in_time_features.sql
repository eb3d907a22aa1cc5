WITH spans AS (
    SELECT *, lead(crawled_at) OVER (PARTITION BY review_id ORDER BY crawled_at) AS seen_again
    FROM ${typed_sightings}
), horizons AS (
    SELECT *, released_at + to_days(horizon_days) AS cutoff
    FROM (SELECT *, unnest([0, 7, 14]) AS horizon_days FROM ${lead_entries})
)
SELECT h.movie_title, horizon_days, count(review_id) AS reviews,
       avg(rating) AS mean_rating, avg(polarity) AS positive_ratio
FROM horizons h
LEFT JOIN spans s ON s.movie_title = h.movie_title
                 AND crawled_at <= cutoff AND coalesce(seen_again > cutoff, true)
GROUP BY ALL
