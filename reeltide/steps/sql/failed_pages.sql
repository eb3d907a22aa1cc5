SELECT snapshot_id, url, outcome FROM ${triage_page_snapshots} WHERE outcome <> 'usable'
