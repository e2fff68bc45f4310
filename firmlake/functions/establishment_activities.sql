-- One row per establishment row and well-formed activity, main or secondary.
SELECT * FROM (
    SELECT cnpj_basico, cnpj_ordem, municipio, situacao_cadastral,
        trim(cod_cnae_fiscal_principal, ' ') AS activity, true AS is_main
    FROM estabelecimentos
    UNION ALL
    SELECT cnpj_basico, cnpj_ordem, municipio, situacao_cadastral,
        trim(unnest(string_split(cod_cnae_fiscal_secundaria, ',')), ' '), false
    FROM estabelecimentos
)
WHERE regexp_full_match(activity, '[0-9]{7}')
