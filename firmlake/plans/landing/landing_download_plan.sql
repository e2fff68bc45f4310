-- The selected files of the stale folders.
SELECT run_id, folder, file_name, href, 'RAW/' || folder || '/' || file_name AS target,
    CASE WHEN href IS NULL THEN 'missing_link' ELSE 'ready' END AS status
FROM ${selected_files}
WHERE stale
