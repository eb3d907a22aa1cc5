SELECT DISTINCT * FROM ${label_reviews}
