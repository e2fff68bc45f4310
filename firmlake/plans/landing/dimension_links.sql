-- The last candidate link of each dimension on each page.
SELECT runs.run_id, dim, arg_max(href, pos) AS href, count(href) AS candidates
FROM (SELECT run_id, unnest((SELECT list(dim_map) FROM dim_map), recursive := true) FROM landing_runs) runs
LEFT JOIN ${page_links} links ON links.run_id = runs.run_id AND folder = 'Dimensoes' AND contains(href, token)
GROUP BY ALL
