SELECT line_id, tokens, coalesce(array_to_string(tokens, ' '), '') AS processed_text
FROM ${worded_reviews}
