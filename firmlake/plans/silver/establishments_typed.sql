-- One typed row per establishment.
WITH typed AS (
    SELECT cnpj_basico, cnpj_ordem, since AS status_date, situacao_cadastral, opened AS start_date, municipio,
        CASE WHEN division IS NOT NULL THEN cod_cnae_fiscal_principal END AS main_activity,
        CASE identificador WHEN '1' THEN true WHEN '2' THEN false END AS is_head_office
    FROM ${dated_establishments}
), further AS (
    SELECT cnpj_basico, cnpj_ordem, list(DISTINCT activity ORDER BY activity) AS activities
    FROM ${establishment_activities} WHERE NOT is_main
    GROUP BY ALL
)
SELECT typed.*, coalesce(activities, []) AS secondary_activities
FROM typed LEFT JOIN further USING (cnpj_basico, cnpj_ordem)
QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem
    ORDER BY status_date DESC NULLS LAST, situacao_cadastral DESC NULLS LAST, start_date DESC NULLS LAST,
        municipio DESC NULLS LAST, main_activity DESC NULLS LAST, is_head_office DESC NULLS LAST) = 1
