-- The catalog beside the features of `reviews`, which the including statement defines.
SELECT entry_id, movie_title, release_date, genre, distributor, screens, audience_3weeks,
       COLUMNS('^positive_ratio_'), COLUMNS('^rating_')
FROM ${dated_catalog} FULL JOIN ${title_features} USING (movie_title)
