-- The number of files per folder on each page, and whether that is all of them.
SELECT run_id, folder, count(href) AS files, count(DISTINCT href) AS linked, files = 10 AND linked = 10 AS complete
FROM (SELECT run_id, unnest(['Empresas', 'Estabelecimento', 'Socios']) AS folder FROM landing_runs)
LEFT JOIN ${page_links} USING (run_id, folder)
GROUP BY run_id, folder
UNION ALL
SELECT run_id, 'Dimensoes', count(dim), count(href), count(dim) = count(href)
FROM landing_runs LEFT JOIN ${dimension_links} USING (run_id)
GROUP BY run_id
