-- Each release that the pages show, and when it was seen.
SELECT published, count(*) AS runs, first(run_id ORDER BY started_at, run_id) AS first_run_id,
    min(started_at) AS first_seen, max(started_at) AS last_seen,
    (min(started_at)::DATE - published)::INT AS days_to_notice
FROM ${publication_dates} JOIN landing_runs USING (run_id)
WHERE published IS NOT NULL
GROUP BY published
