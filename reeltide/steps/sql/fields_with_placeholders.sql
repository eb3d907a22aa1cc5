SELECT review_id,
       coalesce(movie_title, '영화 제목 없음') AS movie_title,
       coalesce(review_contents, '리뷰 내용 없음') AS review_contents,
       coalesce(review_rating, '평점 없음') AS review_rating,
       coalesce(review_timestamp, '작성 시간 없음') AS review_timestamp,
       crawled_at
FROM raw_reviews
