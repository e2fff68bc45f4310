-- Each company once per trade name and sector.
SELECT DISTINCT cnpj_basico, nome_fantasia, division, right(cnpj_basico, 1) IN ('0', '1') AS held_out
FROM ${dated_establishments}
WHERE trim(nome_fantasia) <> ''
