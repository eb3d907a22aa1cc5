-- The rows of `shown`, which the including statement defines, with their `review_time`.
SELECT * EXCLUDE (stripped, parts),
       CASE WHEN contains(stripped, '시간전')
            THEN crawled_at - to_hours(TRY_CAST(
                regexp_extract(stripped, '^([0-9]{1,6})[\t-\r\x85\pZ]*시간전', 1) AS BIGINT))
            WHEN parts.y <> '0000' AND coalesce(TRY_CAST(parts.s AS INT), 0) < 60
            THEN try_strptime(
                concat_ws(' ', parts.y, parts.mo, parts.d,
                          lpad(parts.h, 2, '0'), lpad(parts.mi, 2, '0'), lpad(parts.s, 2, '0')),
                '%Y %m %d %H %M %S')
       END AS review_time
FROM (
    SELECT *,
           regexp_replace(review_timestamp, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           CASE WHEN contains(stripped, '-')
                THEN regexp_extract(stripped,
                    '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?$',
                    ['y', 'mo', 'd', 'h', 'mi', 's'])
                ELSE regexp_extract(stripped,
                    '^(\d{4})\. ?(\d\d?)\. ?(\d\d?)\.?(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
                    ['y', 'mo', 'd', 'h', 'mi', 's'])
           END AS parts
    FROM shown
)
