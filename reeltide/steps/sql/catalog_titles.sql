SELECT movie_title FROM film_catalog
