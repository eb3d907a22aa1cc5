SELECT * EXCLUDE crawled_at,
       min(crawled_at) OVER (PARTITION BY review_id) AS first_seen, crawled_at AS last_seen
FROM raw_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) = 1
