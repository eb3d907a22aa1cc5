SELECT review_id,
       regexp_replace(
           COLUMNS(* EXCLUDE (review_id, crawled_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
       crawled_at
FROM raw_reviews
