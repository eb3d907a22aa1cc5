WITH releases AS (
    SELECT movie_title, release_date, min(entry_id) AS entry_id
    FROM ${dated_catalog}
    WHERE movie_title IS NOT NULL AND release_date IS NOT NULL
    GROUP BY movie_title, release_date
    QUALIFY count(*) OVER (PARTITION BY movie_title) > 1
), nearest AS (
    SELECT entry_id, line_id, rating, polarity
    FROM ${normalize_reviews} JOIN releases USING (movie_title)
    WHERE review_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY abs(epoch(review_time) - epoch(release_date)), release_date
    ) = 1
)
SELECT movie_title, release_date, entry_id, count(line_id) AS reviews,
       avg(rating) AS mean_rating, avg(polarity) AS positive_ratio
FROM releases LEFT JOIN nearest USING (entry_id)
GROUP BY ALL
