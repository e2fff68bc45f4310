-- Each identified person once per company, with the first day on which they joined it.
SELECT nome_socio, cnpj_cpf_socio, [nome_socio, cnpj_cpf_socio] AS person, cnpj_basico,
    min(CASE WHEN regexp_full_match(dt_entrada_sociedade, '[0-9]{8}') AND dt_entrada_sociedade >= '0001'
        THEN try_strptime(dt_entrada_sociedade, '%Y%m%d')::DATE END) AS joined
FROM socios
WHERE cod_identificador_socio = '2' AND nome_socio <> '' AND cnpj_cpf_socio NOT IN ('', '***000000**')
GROUP BY ALL
