-- Each active establishment once per known municipality and sector.
SELECT DISTINCT cnpj_basico, cnpj_ordem, municipio, division
FROM ${dated_establishments}
WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND division IS NOT NULL
