WITH reviews AS (
    SELECT genre, year(release_date)::INT AS release_year, movie_title, rating, polarity,
           CASE WHEN row_number() OVER (PARTITION BY movie_title) = 1
                THEN avg(rating) OVER (PARTITION BY movie_title) END AS film_rating
    FROM ${normalize_reviews} JOIN ${lead_entries} USING (movie_title)
)
SELECT ['genre_year', 'genre', 'year', 'all'][grouping(genre, release_year) + 1] AS group_level,
       genre, release_year, count(DISTINCT movie_title) AS films, count(*) AS reviews,
       avg(rating) AS mean_rating, avg(polarity) AS positive_ratio,
       avg(film_rating) AS film_mean_rating
FROM reviews
GROUP BY CUBE (genre, release_year)
HAVING count(*) > 0
