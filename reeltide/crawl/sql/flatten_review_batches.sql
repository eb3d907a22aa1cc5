SELECT batch_id, (place - 1)::INT AS position, link, unnest(review)
FROM (SELECT batch_id, link, unnest(reviews) AS review, generate_subscripts(reviews, 1) AS place
      FROM review_batches)
WHERE review IS NOT NULL
