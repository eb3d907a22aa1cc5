WITH rated AS (SELECT * FROM ${worded_reviews} WHERE rating IS NOT NULL)
SELECT word, count(*) AS reviews, count(DISTINCT movie_title) AS films, avg(rating) AS mean_rating,
       (avg(rating) - (SELECT avg(rating) FROM rated)) * sqrt(count(*))
           / (SELECT nullif(stddev_pop(rating), 0) FROM rated) AS z
FROM (SELECT movie_title, rating, unnest(list_distinct(words)) AS word FROM rated)
WHERE word NOT IN (SELECT token FROM sentiment_lexicon)
GROUP BY word
HAVING films >= 5 AND abs(z) >= 2
