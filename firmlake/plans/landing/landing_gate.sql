-- Each run's message to the scheduler.
SELECT run_id, count(folder) AS folders, count(*) FILTER (stale) AS stale_folders,
    printf('{"continue": "%d"}', least(stale_folders, 1)) AS message
FROM landing_runs LEFT JOIN ${folder_freshness} USING (run_id)
GROUP BY run_id
