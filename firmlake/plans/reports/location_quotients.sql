-- Specialisation and concentration of each sector in each municipality.
WITH holdings AS (
    SELECT municipio, division, cnpj_basico, count(DISTINCT cnpj_ordem) AS held
    FROM ${dated_establishments}
    WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND division IS NOT NULL
    GROUP BY ALL
), sectors AS (
    SELECT municipio, division, sum(held)::BIGINT AS units, count(*) AS companies, sum(part * part) AS concentration
    FROM (SELECT *, held / sum(held) OVER (PARTITION BY municipio, division) AS part FROM holdings)
    GROUP BY ALL
)
SELECT municipio, division, units, companies,
    (units / sum(units) OVER (PARTITION BY municipio))
        / (sum(units) OVER (PARTITION BY division) / sum(units) OVER ()) AS quotient,
    concentration
FROM sectors
