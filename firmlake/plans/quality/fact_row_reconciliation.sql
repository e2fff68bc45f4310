-- The fact's size, counted on the joins themselves.
WITH factors AS (
    SELECT source_row, cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS factor
    FROM (SELECT *, row_number() OVER () AS source_row FROM estabelecimentos)
    LEFT JOIN empresas USING (cnpj_basico)
    LEFT JOIN simples USING (cnpj_basico)
    LEFT JOIN mun_ibge ON cd_reg = municipio
    LEFT JOIN municipios ON cod = municipio
    GROUP BY ALL
)
SELECT count(*) AS source_rows, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments,
    coalesce(sum(factor), 0)::BIGINT AS fact_rows, count(*) FILTER (factor > 1) AS multiplied_rows,
    coalesce(max(factor), 0) AS max_factor, coalesce(sum(factor) FILTER (cnpj_dv IS NULL), 0)::BIGINT AS null_cnpj_rows
FROM factors
