WITH texts AS (SELECT * FROM ${scored_log})
SELECT CASE WHEN len(words) = 0 THEN 'none' WHEN list_max(words) < 'ㄱ' THEN 'latin'
            WHEN list_min(words) >= 'ㄱ' THEN 'hangul' ELSE 'mixed' END AS script,
       count(*) AS reviews, sum(len(tokens))::BIGINT AS tokens,
       sum(valence_tokens)::BIGINT AS valence_tokens,
       count(*) FILTER (valence_tokens = 0) AS unscored,
       count(*) FILTER (verdict = '중립적') AS neutral,
       avg((valence_tokens > 0)::INT) AS coverage
FROM ${worded_texts}
GROUP BY script
