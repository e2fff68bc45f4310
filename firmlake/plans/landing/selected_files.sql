-- The files that each run's argument selects, in its watched folders.
WITH files AS (
    SELECT run_id, folder, upper(folder) AS name, href,
        prefix || (row_number() OVER (PARTITION BY run_id, folder ORDER BY pos) - 1) || '.zip' AS file_name
    FROM ${page_links}
    JOIN (VALUES ('Empresas', 'REG_EMPRESAS_'), ('Estabelecimento', 'REG_ESTAB_'), ('Socios', 'REG_SOCIOS_'))
        themes (folder, prefix) USING (folder)
    UNION ALL
    SELECT run_id, 'Dimensoes', dim, href, dim || '.zip' FROM ${dimension_links}
)
SELECT run_id, folder, file_name, href, published, stale
FROM files
JOIN ${folder_freshness} USING (run_id, folder)
SEMI JOIN (SELECT run_id, unnest(targets) AS name FROM ${selection_token_audit}) USING (run_id, name)
