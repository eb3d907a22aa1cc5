WITH shown AS (SELECT *, TIMESTAMP '2023-11-25 16:00:00' AS crawled_at FROM labelled_reviews)
SELECT line_id, movie_title, review_contents, review_time, rating, polarity FROM ${typed_rows}
