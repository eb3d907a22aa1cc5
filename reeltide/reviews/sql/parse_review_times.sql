WITH shown AS (SELECT DISTINCT review_id, crawled_at, review_timestamp FROM raw_reviews)
SELECT review_id, crawled_at, review_time,
       CASE WHEN review_time IS NULL THEN 'unparsed'
            WHEN contains(review_timestamp, '시간전') THEN 'relative'
            ELSE 'absolute' END AS time_form
FROM ${shown_times}
