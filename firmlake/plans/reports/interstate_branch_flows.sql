-- The active branches by their own state and their company's.
WITH homes AS (
    SELECT cnpj_basico, first(uf ORDER BY cnpj_ordem, uf) AS home_uf
    FROM estabelecimentos WHERE identificador = '1' AND uf IS NOT NULL
    GROUP BY cnpj_basico
), flows AS (
    SELECT home_uf, uf AS branch_uf, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS branches,
        count(DISTINCT cnpj_basico) AS companies
    FROM estabelecimentos LEFT JOIN homes USING (cnpj_basico)
    WHERE identificador = '2' AND situacao_cadastral = '02'
    GROUP BY ALL
)
SELECT *, branches / sum(branches) OVER (PARTITION BY branch_uf) AS share FROM flows
