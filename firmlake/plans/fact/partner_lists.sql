-- Each company's distinct partner names, documents and kinds as three sorted lists.
SELECT cnpj_basico,
    coalesce(string_agg(DISTINCT nome_socio, ',' ORDER BY nome_socio), '') AS nome_socios,
    coalesce(string_agg(DISTINCT cnpj_cpf_socio, ',' ORDER BY cnpj_cpf_socio), '') AS cnpj_cpf_socios,
    coalesce(string_agg(DISTINCT cod_identificador_socio, ',' ORDER BY cod_identificador_socio), '')
        AS cod_identificador_socios
FROM socios
GROUP BY cnpj_basico
