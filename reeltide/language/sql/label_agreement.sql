SELECT *, reviews / sum(reviews) OVER (PARTITION BY stored_label) AS label_share
FROM (
    SELECT CASE WHEN sentiment IN ('긍정적', '부정적', '중립적') THEN sentiment
                ELSE 'unknown' END AS stored_label,
           verdict AS lexicon_label,
           CASE WHEN rating < 4 THEN 'low' WHEN rating < 7 THEN 'middle' WHEN rating >= 7 THEN 'high'
                ELSE 'none' END AS rating_band,
           count(*) AS reviews
    FROM ${scored_labelled_reviews} JOIN ${normalize_reviews} USING (line_id)
    GROUP BY ALL
)
