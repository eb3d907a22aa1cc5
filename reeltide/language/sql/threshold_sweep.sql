WITH tried AS (
    SELECT threshold_pct, sentiment,
           CASE WHEN round(compound * 10000) >= threshold_pct * 100 THEN '긍정적'
                WHEN round(compound * 10000) <= -threshold_pct * 100 THEN '부정적'
                ELSE '중립적' END AS given
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ${scored_labelled_reviews})
    WHERE sentiment IN ('긍정적', '부정적', '중립적')
), per_label AS (
    SELECT threshold_pct, label,
           count(*) FILTER (sentiment = label) AS old_count,
           count(*) FILTER (given = label) AS new_count,
           count(*) FILTER (sentiment = label AND given = label) AS agreeing
    FROM (SELECT *, unnest(['긍정적', '부정적', '중립적']) AS label FROM tried)
    GROUP BY ALL
)
SELECT threshold_pct,
       max(new_count) FILTER (label = '긍정적') AS positive,
       max(new_count) FILTER (label = '부정적') AS negative,
       max(new_count) FILTER (label = '중립적') AS neutral,
       sum(agreeing) / sum(old_count) AS accuracy,
       avg(2 * agreeing / greatest(old_count + new_count, 1)) AS macro_f1
FROM per_label
GROUP BY threshold_pct
