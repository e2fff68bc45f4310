-- Distinct establishments and companies at each level of state, municipality and sector.
SELECT (3 - grouping(uf) - grouping(municipio) - grouping(division))::INT AS level, uf, municipio, division,
    count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments,
    count(DISTINCT (cnpj_basico, cnpj_ordem)) FILTER (situacao_cadastral = '02') AS active,
    count(DISTINCT cnpj_basico) AS companies
FROM ${dated_establishments}
GROUP BY ROLLUP (uf, municipio, division)
HAVING count(*) > 0
