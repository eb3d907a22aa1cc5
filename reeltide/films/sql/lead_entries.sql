-- The row that speaks for each dated title.
SELECT movie_title, entry_id, release_date, release_date::TIMESTAMP AS released_at,
       coalesce(genre, 'unknown') AS genre, coalesce(distributor, 'unknown') AS distributor
FROM ${dated_catalog}
WHERE movie_title IS NOT NULL AND release_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_title ORDER BY release_date, entry_id) = 1
