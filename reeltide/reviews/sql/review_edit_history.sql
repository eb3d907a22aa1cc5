WITH marked AS (
    SELECT *,
           row_number() OVER w = 1
               OR review_contents IS DISTINCT FROM lag(review_contents) OVER w
               OR review_rating IS DISTINCT FROM lag(review_rating) OVER w AS starts
    FROM (SELECT DISTINCT * FROM raw_reviews)
    WINDOW w AS (PARTITION BY review_id ORDER BY crawled_at)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY review_id ORDER BY crawled_at))::INT AS version_no
    FROM marked
)
SELECT review_id, version_no, review_contents, review_rating,
       min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY review_id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY review_id, version_no, review_contents, review_rating
