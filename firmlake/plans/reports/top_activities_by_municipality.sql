-- The five most common activities of each municipality.
WITH counts AS (
    SELECT municipio, activity, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments,
        count(DISTINCT (cnpj_basico, cnpj_ordem)) FILTER (is_main) AS as_main
    FROM ${establishment_activities}
    WHERE situacao_cadastral = '02' AND municipio IS NOT NULL
    GROUP BY ALL
)
SELECT municipio, (row_number() OVER (PARTITION BY municipio ORDER BY establishments DESC, activity))::INT AS position,
    activity, descricao AS label, establishments, as_main
FROM counts LEFT JOIN codigos ON lista = 'cnae' AND cod = activity
QUALIFY position <= 5
