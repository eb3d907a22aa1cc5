-- Each sighting of the review log once, labelled and typed.
WITH shown AS (SELECT DISTINCT * FROM ${label_reviews})
SELECT * FROM ${typed_rows}
