-- The selected files that are missing, empty or older than the release.
WITH entries AS (
    SELECT *, string_split(dir_path, '/')[-2] AS folder
    FROM landing_files
    QUALIFY row_number() OVER (
        PARTITION BY run_id, folder, file_name ORDER BY modified_at DESC NULLS LAST, size_bytes DESC NULLS LAST) = 1
)
SELECT run_id, folder, file_name, href,
    CASE
        WHEN dir_path IS NULL THEN 'missing'
        WHEN size_bytes IS NULL OR size_bytes <= 0 THEN 'empty'
        WHEN published > modified_at::DATE THEN 'outdated'
    END AS reason
FROM ${selected_files} LEFT JOIN entries USING (run_id, folder, file_name)
WHERE reason IS NOT NULL
