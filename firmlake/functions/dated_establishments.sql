-- The establishment rows with their two dates and their sector decoded; null where malformed.
SELECT *,
    CASE WHEN regexp_full_match(dt_inicio_atividade, '[0-9]{8}') AND dt_inicio_atividade >= '0001'
        THEN try_strptime(dt_inicio_atividade, '%Y%m%d')::DATE END AS opened,
    CASE WHEN regexp_full_match(dt_situacao_cadastral, '[0-9]{8}') AND dt_situacao_cadastral >= '0001'
        THEN try_strptime(dt_situacao_cadastral, '%Y%m%d')::DATE END AS since,
    CASE WHEN regexp_full_match(cod_cnae_fiscal_principal, '[0-9]{7}')
        THEN left(cod_cnae_fiscal_principal, 2) END AS division
FROM estabelecimentos
