SELECT snapshot_id, url,
       CASE WHEN search_query IS NULL THEN 'film' ELSE 'search' END AS page_kind,
       CASE WHEN status IS NULL OR html IS NULL THEN 'no_response'
            WHEN status >= 400 THEN 'http_error'
            WHEN page_kind = 'search' AND NOT contains(html, '/moviedb/main?movieId=')
                THEN 'no_results'
            ELSE 'usable' END AS outcome
FROM page_snapshots
