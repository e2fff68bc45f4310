-- What the gated refresh reports.
SELECT count(*) AS runs,
    count(*) FILTER (stale_folders > 0) AS go_runs,
    (SELECT count(*) FROM ${landing_download_plan} WHERE status = 'ready') AS ready_files,
    (SELECT count(*) FROM ${landing_download_plan} WHERE status = 'missing_link') AS missing_links,
    count(*) FILTER (stale_folders > 0) > 0 AS rebuilt,
    CASE WHEN count(*) FILTER (stale_folders > 0) > 0 THEN (SELECT count(*) FROM ${registry_fact}) END AS fact_rows
FROM ${landing_gate}
