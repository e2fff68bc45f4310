-- The greatest usable size that each company has declared.
SELECT cnpj_basico, max(porte_da_empresa) FILTER (porte_da_empresa IN ('1', '3', '5')) AS declared,
    right(cnpj_basico, 1) IN ('0', '1') AS held_out
FROM empresas
GROUP BY cnpj_basico
