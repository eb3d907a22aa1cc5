-- The rows of `texts` with their score and `verdict` under `lexicon`.
WITH sums AS (
    SELECT text, count(*) AS found,
           CASE WHEN abs(sum(v)) >= 1e-9 THEN sum(v) + sign(sum(v)) * 0.292
               * least(length(text) - length(replace(text, '!', '')), 4) END AS s
    FROM ${token_values} GROUP BY text
)
SELECT texts.*, coalesce(found, 0) AS valence_tokens,
       coalesce(round(s / sqrt(s * s + 15), 4), 0) AS compound,
       CASE WHEN compound >= 0.05 THEN '긍정적' WHEN compound <= -0.05 THEN '부정적'
            ELSE '중립적' END AS verdict
FROM texts LEFT JOIN sums ON text = review_contents
