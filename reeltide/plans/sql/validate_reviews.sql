WITH shown AS (SELECT *, '' AS sentiment, count(*) AS copies FROM raw_reviews GROUP BY ALL),
checked AS (
    SELECT review_id, crawled_at, unnest([
        CASE WHEN movie_title IS NULL OR movie_title = '영화 제목 없음' THEN 'no_title'
             WHEN listed IS NULL THEN 'unlisted_title' END,
        CASE WHEN coalesce(review_contents, '') IN ('', '리뷰 내용 없음') THEN 'no_text' END,
        CASE WHEN rating IS NULL THEN 'no_rating'
             WHEN rating < 0 OR rating > 10 THEN 'rating_range' END,
        CASE WHEN review_time IS NULL THEN 'no_time' END,
        CASE WHEN copies > 1 THEN 'repeated' END
    ]) AS defect, copies
    FROM ${typed_rows}
    LEFT JOIN (SELECT DISTINCT movie_title, true AS listed FROM film_catalog) USING (movie_title)
)
SELECT * FROM checked WHERE defect IS NOT NULL
