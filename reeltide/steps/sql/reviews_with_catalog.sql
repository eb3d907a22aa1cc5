SELECT movie_title, * EXCLUDE movie_title
FROM ${summary_columns} LEFT JOIN ${dated_catalog} USING (movie_title)
