WITH folded AS (
    SELECT movie_title, listed, count(*) AS reviews,
           regexp_replace(lower(nfc_normalize(movie_title)), '[\t-\r\x85\pZ]', '', 'g') AS f
    FROM (SELECT movie_title, false AS listed FROM labelled_reviews
          ANTI JOIN film_catalog USING (movie_title)
          UNION ALL SELECT movie_title, true FROM film_catalog)
    WHERE movie_title IS NOT NULL
    GROUP BY movie_title, listed
), variants AS (
    -- Each title whole (place 0) and with the letter at each place left out.
    SELECT *, CASE WHEN place = 0 THEN f ELSE left(f, place - 1) || substr(f, place + 1) END AS rest
    FROM (SELECT *, unnest(range(length(f) + 1)) AS place FROM folded)
), nearest AS (
    SELECT u.movie_title, c.movie_title AS catalog_title, min((u.f <> c.f)::INT) AS distance
    FROM variants u JOIN variants c ON u.rest = c.rest AND NOT u.listed AND c.listed
    WHERE u.place = 0 OR c.place = 0 OR u.place = c.place
    GROUP BY u.movie_title, c.movie_title
    QUALIFY distance = min(distance) OVER (PARTITION BY u.movie_title)
)
SELECT movie_title, reviews, min(catalog_title) AS catalog_title, min(distance) AS distance,
       count(catalog_title) AS candidates
FROM folded LEFT JOIN nearest USING (movie_title)
WHERE NOT listed
GROUP BY movie_title, reviews
