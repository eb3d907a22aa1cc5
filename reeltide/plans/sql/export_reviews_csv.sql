SELECT line_id,
       CASE WHEN COLUMNS(* EXCLUDE line_id) NOT IN ('', 'NA', 'NaN', 'null')
            THEN COLUMNS(* EXCLUDE line_id) END
FROM labelled_reviews
