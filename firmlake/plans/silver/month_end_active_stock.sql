-- The active establishments per state in a full snapshot of each month's end.
WITH calendar AS (
    SELECT generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH) AS months
    FROM estab_updates
), updated AS (
    SELECT * FROM (SELECT *, unnest((SELECT months FROM calendar)) AS month FROM estab_updates)
    WHERE changed_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, cnpj_basico, cnpj_ordem ORDER BY changed_at DESC, update_id DESC) = 1
), snapshots AS (
    SELECT * FROM updated WHERE NOT removed
    UNION ALL BY NAME
    SELECT * FROM (SELECT *, unnest((SELECT months FROM calendar)) AS month FROM estabelecimentos)
    ANTI JOIN updated USING (month, cnpj_basico, cnpj_ordem)
)
SELECT month::DATE AS month, uf, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS active
FROM snapshots
WHERE situacao_cadastral = '02'
GROUP BY ALL
