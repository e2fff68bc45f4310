-- How long each folder stayed behind each release.
SELECT published, folder, count(*) AS runs, count(*) FILTER (published > landed) AS runs_behind,
    min(started_at) AS first_seen, min(started_at) FILTER (published <= landed) AS first_current,
    coalesce(max(published - landed) FILTER (published > landed), 0)::INT AS max_days_behind
FROM ${folder_freshness} JOIN landing_runs USING (run_id)
WHERE published IS NOT NULL AND landed IS NOT NULL
GROUP BY ALL
