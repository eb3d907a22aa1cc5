-- The labelled rows of `shown` with their time, rating and polarity.
SELECT *,
       TRY_CAST(regexp_extract(
           review_rating, '^[\t-\r\x85\pZ]*([+-]?\d+(?:\.\d+)?)[\t-\r\x85\pZ]*$', 1
       ) AS DOUBLE) AS rating,
       CASE sentiment WHEN '긍정적' THEN 1 WHEN '부정적' THEN -1 ELSE 0 END AS polarity
FROM ${shown_times}
