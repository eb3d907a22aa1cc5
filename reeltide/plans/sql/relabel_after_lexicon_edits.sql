WITH texts AS (SELECT DISTINCT * FROM raw_reviews),
lexicon AS (
    SELECT * FROM sentiment_lexicon ANTI JOIN lexicon_edits USING (token)
    UNION ALL
    SELECT token, kind, weight FROM lexicon_edits
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY edited_at DESC, edit_id DESC) = 1
        AND kind IS NOT NULL
)
SELECT DISTINCT review_id, crawled_at, o.movie_title,
       o.compound AS old_compound, n.compound AS new_compound,
       o.verdict AS old_sentiment, n.verdict AS new_sentiment
FROM ${scored_log} o JOIN ${scored_texts} n USING (review_id, crawled_at)
WHERE o.verdict <> n.verdict
