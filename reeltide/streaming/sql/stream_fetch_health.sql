SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, page_kind,
       count(*) AS fetches,
       count(*) FILTER (outcome = 'no_response') AS no_response,
       count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'no_results') AS no_results,
       count(*) >= 5 AND 4 * count(*) FILTER (outcome <> 'usable') > count(*) AS alert
FROM (SELECT fetched_at, page_kind, outcome, unnest([0, 15, 30, 45]) AS back
      FROM page_snapshots JOIN ${triage_page_snapshots} USING (snapshot_id))
GROUP BY window_start, page_kind
