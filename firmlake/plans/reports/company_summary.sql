-- One row per company with its footprint, age, capital and partners.
WITH footprints AS (
    SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS establishments,
        count(DISTINCT cnpj_ordem) FILTER (situacao_cadastral = '02') AS active,
        count(DISTINCT municipio) FILTER (situacao_cadastral = '02') AS municipalities,
        list_sort(list_distinct(list(CASE WHEN situacao_cadastral = '02' THEN uf END))) AS states,
        min(opened) AS first_opened,
        max(CASE WHEN regexp_full_match(capital_social, '[0-9]{1,16}(,[0-9]{2})?')
            THEN replace(capital_social, ',', '.')::DECIMAL(18, 2) END) AS capital
    FROM ${dated_establishments} FULL JOIN empresas USING (cnpj_basico)
    GROUP BY cnpj_basico
)
SELECT *,
    (SELECT count(DISTINCT [nome_socio, cnpj_cpf_socio]) FROM socios WHERE socios.cnpj_basico = footprints.cnpj_basico)
        AS partners
FROM footprints
