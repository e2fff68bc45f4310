-- Which company owns which.
SELECT DISTINCT left(cnpj_cpf_socio, 8) AS owner, cnpj_basico AS company
FROM socios
WHERE cod_identificador_socio = '1' AND regexp_full_match(cnpj_cpf_socio, '[0-9]{14}')
