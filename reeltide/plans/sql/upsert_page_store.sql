SELECT url, snapshot_id, search_query, fetched_at, strlen(html) AS html_bytes
FROM page_snapshots JOIN ${triage_page_snapshots} USING (snapshot_id, url)
WHERE outcome = 'usable'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) = 1
