-- The catalog with its release dates parsed.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(release_date, '\d{8}') AND release_date >= '0001'
         THEN try_strptime(release_date, '%Y%m%d')::DATE END AS release_date
)
FROM film_catalog
