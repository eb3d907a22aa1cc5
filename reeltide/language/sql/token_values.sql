-- Every valence token of the distinct `texts` with its value under `lexicon`.
WITH looked_up AS (
    SELECT t.*, kind, CASE WHEN isfinite(weight) THEN weight ELSE 0 END AS w
    FROM (SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
          FROM ${split_texts}) t
    LEFT JOIN lexicon ON lexicon.token = lower(t.token)
), in_context AS (
    SELECT *,
           lag(boost, 1, 0) OVER t + 0.95 * lag(boost, 2, 0) OVER t + 0.9 * lag(boost, 3, 0) OVER t
               AS boosts,
           count(*) FILTER (kind = 'negator') OVER (t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
               AS negators,
           min(place) FILTER (kind = 'contrast') OVER (PARTITION BY text) AS contrast_at,
           regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '[\p{Ll}\p{Lt}]')
               AND regexp_matches(text, '\p{Ll}') AS shouted
    FROM (SELECT *, CASE WHEN kind = 'booster' THEN w ELSE 0 END AS boost FROM looked_up)
    WINDOW t AS (PARTITION BY text ORDER BY place)
)
SELECT text, lower(token) AS token,
       (w + sign(w) * (0.733 * shouted::INT + boosts)) * pow(-0.74, negators)
           * CASE WHEN place < contrast_at THEN 0.5 WHEN place > contrast_at THEN 1.5 ELSE 1 END AS v
FROM in_context
WHERE kind = 'valence'
