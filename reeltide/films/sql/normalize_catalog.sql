SELECT c.entry_id, c.movie_title, c.release_date,
       c.release_date + INTERVAL 7 DAY AS one_week_cutoff,
       c.release_date + INTERVAL 14 DAY AS two_week_cutoff,
       nullif(count(c.movie_title) OVER (PARTITION BY c.movie_title), 0) AS title_rows,
       l.release_date AS first_release,
       c.entry_id IS NOT DISTINCT FROM l.entry_id AS is_lead
FROM ${dated_catalog} c
LEFT JOIN ${lead_entries} l ON c.movie_title = l.movie_title
