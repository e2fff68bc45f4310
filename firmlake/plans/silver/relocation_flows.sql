-- The moves between each two municipalities.
WITH places AS (
    SELECT cnpj_basico, cnpj_ordem, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS update_id,
        max(municipio) AS municipio
    FROM estabelecimentos WHERE regexp_full_match(municipio, '[0-9]{4}')
    GROUP BY cnpj_basico, cnpj_ordem
    UNION
    SELECT cnpj_basico, cnpj_ordem, changed_at, update_id, municipio
    FROM estab_updates WHERE NOT removed AND regexp_full_match(municipio, '[0-9]{4}')
), steps AS (
    SELECT cnpj_basico, cnpj_ordem, municipio AS destination,
        lag(municipio) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY changed_at NULLS FIRST, update_id) AS origin
    FROM places
), flows AS (
    SELECT origin, destination, count(*) AS moves, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments
    FROM steps WHERE origin <> destination
    GROUP BY ALL
)
SELECT flows.*, flows.moves - coalesce(back.moves, 0) AS net_moves
FROM flows LEFT JOIN flows back ON back.origin = flows.destination AND back.destination = flows.origin
