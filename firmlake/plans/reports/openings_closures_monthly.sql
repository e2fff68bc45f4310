-- Each state's openings, closures and running balance by month.
WITH lives AS (
    SELECT uf, cnpj_basico, cnpj_ordem,
        min(opened) FILTER (opened <= '2023-12-31') AS opening,
        max(since) FILTER (since <= '2023-12-31' AND situacao_cadastral = '08') AS closure
    FROM ${dated_establishments}
    GROUP BY ALL
), happenings AS (
    SELECT uf, kind, date_trunc('month', moment) AS month FROM lives UNPIVOT (moment FOR kind IN (opening, closure))
), counts AS (
    SELECT uf, month::DATE AS month,
        count(*) FILTER (kind = 'opening') AS opened, count(*) FILTER (kind = 'closure') AS closed
    FROM (
        FROM happenings
        UNION ALL
        SELECT uf, NULL, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) FROM happenings GROUP BY uf
    )
    GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER (PARTITION BY uf ORDER BY month))::BIGINT AS balance FROM counts
