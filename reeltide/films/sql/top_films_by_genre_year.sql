WITH reviews AS (SELECT * FROM ${normalize_reviews} WHERE rating IS NOT NULL),
films AS (
    SELECT genre, year(release_date)::INT AS release_year, movie_title, count(*) AS rated,
           (sum(rating) + 20 * (SELECT avg(rating) FROM reviews)) / (count(*) + 20) AS weighted_rating
    FROM reviews JOIN ${lead_entries} USING (movie_title)
    GROUP BY genre, release_year, movie_title
)
SELECT genre, release_year,
       (row_number() OVER (
           PARTITION BY genre, release_year ORDER BY weighted_rating DESC, movie_title
       ))::INT AS place,
       movie_title, rated, weighted_rating
FROM films
QUALIFY place <= 10
