-- The updates that change an establishment's status.
WITH initial AS (SELECT cnpj_basico, cnpj_ordem, max(situacao_cadastral) AS status FROM estabelecimentos GROUP BY ALL)
SELECT update_id, cnpj_basico, cnpj_ordem, changed_at,
    coalesce(lag(situacao_cadastral) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY changed_at, update_id), status)
        AS old_status,
    situacao_cadastral AS new_status
FROM (SELECT DISTINCT * FROM estab_updates WHERE NOT removed AND situacao_cadastral IS NOT NULL)
LEFT JOIN initial USING (cnpj_basico, cnpj_ordem)
QUALIFY old_status IS DISTINCT FROM new_status
