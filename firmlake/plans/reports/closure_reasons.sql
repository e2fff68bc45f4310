-- The closures by year and reason, with the median length of life.
WITH reasons AS (
    SELECT year(since)::INT AS year, reason, count(*) AS closures, median(since - opened) AS median_days
    FROM (
        SELECT DISTINCT cnpj_basico, cnpj_ordem, opened, since, cod_motivo_situacao_cadastral AS reason
        FROM ${dated_establishments} WHERE situacao_cadastral = '08' AND since >= opened
    )
    GROUP BY ALL
)
SELECT year, reason, descricao AS label, closures,
    closures / sum(closures) OVER (PARTITION BY year) AS share, median_days
FROM reasons LEFT JOIN codigos ON lista = 'motivo' AND cod = reason
