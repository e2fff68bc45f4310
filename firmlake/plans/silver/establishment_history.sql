-- The periods in which an establishment's status, municipality and main activity stayed the same.
WITH timeline AS (
    SELECT cnpj_basico, cnpj_ordem, NULL::TIMESTAMP AS valid_from,
        [situacao_cadastral, municipio, cod_cnae_fiscal_principal] AS state
    FROM estabelecimentos
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem
        ORDER BY situacao_cadastral DESC NULLS LAST, municipio DESC NULLS LAST,
            cod_cnae_fiscal_principal DESC NULLS LAST) = 1
    UNION ALL
    SELECT cnpj_basico, cnpj_ordem, changed_at,
        CASE WHEN removed THEN ['gone'] ELSE [situacao_cadastral, municipio, cod_cnae_fiscal_principal] END
    FROM estab_updates
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, changed_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM timeline
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM starts
)
SELECT cnpj_basico, cnpj_ordem,
    (row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from NULLS FIRST))::INT AS version,
    state[1] AS situacao_cadastral, state[2] AS municipio, state[3] AS cod_cnae_fiscal_principal, valid_from, valid_to
FROM periods
WHERE len(state) = 3
