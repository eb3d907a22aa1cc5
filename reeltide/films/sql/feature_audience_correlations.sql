WITH points AS (
    SELECT feature, value, audience_3weeks
    FROM (SELECT audience_3weeks, COLUMNS('^(positive_ratio|rating)_') FROM ${release_features})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(positive_ratio|rating)_')))
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + count(*) OVER (PARTITION BY feature, value) / 2 AS value_rank,
           rank() OVER (PARTITION BY feature ORDER BY audience_3weeks)
               + count(*) OVER (PARTITION BY feature, audience_3weeks) / 2 AS audience_rank
    FROM points WHERE audience_3weeks >= 0 AND value IS NOT NULL
)
SELECT feature, count(value) AS films,
       nullif(corr(value, ln(1 + audience_3weeks)), 'NaN') AS pearson,
       nullif(corr(value_rank, audience_rank), 'NaN') AS spearman
FROM (SELECT DISTINCT feature FROM points) LEFT JOIN ranked USING (feature)
GROUP BY feature
