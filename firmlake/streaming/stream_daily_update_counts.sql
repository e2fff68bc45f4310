-- The updates per day of effect and state.
SELECT changed_at::DATE AS day, uf, count(*) AS updates, count(*) FILTER (removed) AS removals,
    count(*) FILTER (NOT removed AND situacao_cadastral = '08') AS closed,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late
FROM (SELECT DISTINCT * FROM estab_updates)
GROUP BY ALL
