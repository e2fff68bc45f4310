-- The establishment rows with labels for their codes.
WITH pieces AS (
    SELECT listed, trim(unnest(string_split(listed, ',')), ' ') AS cod,
        generate_subscripts(string_split(listed, ','), 1) AS place
    FROM (SELECT DISTINCT cod_cnae_fiscal_secundaria AS listed FROM estabelecimentos)
), decoded AS (
    SELECT listed, list(descricao ORDER BY place) AS labels
    FROM pieces JOIN codigos USING (cod)
    WHERE lista = 'cnae' AND descricao IS NOT NULL
    GROUP BY listed
)
SELECT cnpj_basico, cnpj_ordem,
    CASE WHEN regexp_full_match(uf, '[A-Z]{2}') THEN uf ELSE 'UNKNOWN' END AS state,
    situacao_cadastral,
    (SELECT descricao FROM municipios WHERE cod = municipio) AS municipality,
    (SELECT descricao FROM codigos WHERE lista = 'cnae' AND cod = cod_cnae_fiscal_principal) AS main_activity,
    (SELECT descricao FROM codigos WHERE lista = 'motivo' AND cod = cod_motivo_situacao_cadastral) AS status_reason,
    coalesce(labels, []) AS secondary_activities
FROM estabelecimentos LEFT JOIN decoded ON listed = cod_cnae_fiscal_secundaria
