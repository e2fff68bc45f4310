-- The exact number of people behind active businesses: overall, per state, and per state and sector.
SELECT 2 - bit_count(grouping(uf, division)) AS level, uf, division, count(DISTINCT person) AS persons
FROM ${dated_establishments} JOIN ${person_seats} USING (cnpj_basico)
WHERE situacao_cadastral = '02'
GROUP BY ROLLUP (uf, division)
