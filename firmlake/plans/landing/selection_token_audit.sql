-- What each token of each run's file argument selects.
WITH tokens AS (
    SELECT run_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, trim(unnest(pieces), E' \t\r\n') AS token,
        (SELECT list(name ORDER BY name)
         FROM (SELECT dim AS name FROM dim_map UNION SELECT unnest(['EMPRESAS', 'ESTABELECIMENTO', 'SOCIOS']))) AS names
    FROM (SELECT run_id, string_split(upper(arquivo), ',') AS pieces FROM landing_runs)
)
SELECT run_id, pos, token,
    list_filter(names, lambda name: token = '*' OR contains(name, token)) AS targets,
    CASE len(targets) WHEN 0 THEN 'none' WHEN len(names) THEN 'all' ELSE 'some' END AS effect
FROM tokens
