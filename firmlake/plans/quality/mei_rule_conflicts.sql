-- The micro-entrepreneurs whose other records contradict that status.
WITH checked AS (
    SELECT company AS cnpj_basico, [
        CASE WHEN company IN (SELECT cnpj_basico FROM simples
                              WHERE opcao_mei = 'S' AND opcao_simples IS DISTINCT FROM 'S')
            THEN 'not_in_simples' END,
        CASE WHEN company NOT IN (SELECT cnpj_basico FROM empresas) THEN 'no_company'
            WHEN company NOT IN (SELECT cnpj_basico FROM empresas WHERE natureza_juridica = '2135')
            THEN 'legal_form' END,
        CASE WHEN company IN (SELECT cnpj_basico FROM socios) THEN 'has_partners' END,
        CASE WHEN (SELECT count(DISTINCT cnpj_ordem) FROM estabelecimentos
                   WHERE cnpj_basico = company AND situacao_cadastral = '02') > 1 THEN 'several_establishments' END
    ] AS findings
    FROM (SELECT DISTINCT cnpj_basico AS company FROM simples WHERE opcao_mei = 'S')
)
SELECT cnpj_basico, list_filter(findings, lambda finding: finding IS NOT NULL) AS conflicts
FROM checked
WHERE len(conflicts) > 0
