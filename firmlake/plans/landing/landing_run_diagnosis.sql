-- The runs with a problem in their page, their argument or their landing area.
WITH folders AS (
    SELECT run_id, string_split(dir_path, '/')[-2] AS folder, file_name, size_bytes
    FROM landing_files
    WHERE folder IN ('Empresas', 'Estabelecimento', 'Socios', 'Dimensoes')
), findings (run_id, place, problem) AS (
    SELECT run_id, 1, 'no_release_date' FROM ${publication_dates} WHERE published IS NULL
    UNION SELECT run_id, 2, 'incomplete_release' FROM ${theme_file_counts} WHERE NOT complete
    UNION SELECT run_id, 3, 'selects_nothing' FROM ${selection_token_audit} WHERE effect = 'none'
    UNION SELECT run_id, 3, 'selects_nothing' FROM landing_runs WHERE arquivo IS NULL
    UNION SELECT run_id, 4, 'missing_folder' FROM landing_runs LEFT JOIN folders USING (run_id)
        GROUP BY run_id HAVING count(DISTINCT folder) < 4
    UNION SELECT run_id, 5, 'empty_file' FROM folders WHERE file_name IS NOT NULL AND size_bytes = 0
)
SELECT run_id, started_at, published, list(problem ORDER BY place) AS problems
FROM findings JOIN landing_runs USING (run_id) JOIN ${publication_dates} USING (run_id)
GROUP BY ALL
