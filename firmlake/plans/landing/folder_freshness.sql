-- Whether each run's watched folders are older than the release, by date and by text.
WITH folders AS (
    SELECT run_id, string_split(dir_path, '/')[-2] AS folder, max(modified_at)::DATE AS landed
    FROM landing_files
    GROUP BY ALL
)
SELECT run_id, folder, landed, published,
    (exec_manual = '1' OR published > landed) IS TRUE AS stale,
    (exec_manual = '1' OR published_text > strftime(landed, '%d/%m/%Y')) IS TRUE AS stale_string
FROM folders JOIN landing_runs USING (run_id) JOIN ${publication_dates} USING (run_id)
WHERE NOT regexp_matches(folder, 'RAW|Simples')
