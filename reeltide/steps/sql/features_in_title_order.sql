SELECT * FROM ${release_features} ORDER BY movie_title NULLS LAST
