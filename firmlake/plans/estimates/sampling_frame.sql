-- The units that a sample is drawn from: each active establishment once per state and sector.
SELECT DISTINCT uf, division, cnpj_basico, cnpj_ordem FROM ${dated_establishments} WHERE situacao_cadastral = '02'
