-- Both size classifications for every combination of legal form, declared size and tax options in use.
WITH combinations AS (
    SELECT natureza_juridica AS form, porte_da_empresa AS declared, opcao_simples AS simplified, opcao_mei AS micro
    FROM empresas FULL JOIN simples USING (cnpj_basico)
    UNION
    SELECT NULL, NULL, NULL, NULL
)
SELECT [form, declared, simplified, micro] AS evidence,
    CASE
        WHEN form LIKE '1%' THEN 'GOV'
        WHEN form LIKE '3%' THEN 'SFL'
        WHEN form = '2135' AND micro = 'S' THEN 'MEI'
        WHEN declared IN ('1', '2') THEN 'Micro'
        WHEN declared IN ('3', '4') OR (declared = '5' AND simplified = 'S') THEN 'Pequena'
        WHEN declared = '5' AND coalesce(simplified, 'N') = 'N' THEN 'Média e grande'
        ELSE 'Nao informado'
    END AS nm_porte_obs,
    CASE declared
        WHEN '1' THEN 'Micro Empresa' WHEN '3' THEN 'Empresa de Pequeno Porte' WHEN '5' THEN 'Demais'
        ELSE 'Nao Informado'
    END AS nm_porte_receita
FROM combinations
