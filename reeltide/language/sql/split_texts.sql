-- Each distinct text of `texts`, which the including statement defines, with its tokens and words.
SELECT text,
       regexp_extract_all(text, '[가-힣]+|[ㄱ-ㅣ]+|[A-Za-zÀ-ÖØ-öø-ÿ]+(?:''[A-Za-z]+)?'
           || '|[0-9]+|[[:punct:]]+|[^\x00-\x20\pZ]') AS tokens,
       [lower(t) FOR t IN tokens
        IF text <> '리뷰 내용 없음' AND regexp_matches(t, '^[가-힣ㄱ-ㅣA-Za-zÀ-ÖØ-öø-ÿ]')] AS words
FROM (SELECT DISTINCT coalesce(review_contents, '') AS text FROM texts)
