SELECT movie_title, url, snapshot_id
FROM (SELECT DISTINCT movie_title FROM film_catalog WHERE movie_title IS NOT NULL)
LEFT JOIN ${upsert_page_store} ON search_query = movie_title
