-- Each company's partners as three arrays and as records.
WITH triples AS (
    SELECT DISTINCT cnpj_basico, nome_socio AS name, cnpj_cpf_socio AS document, cod_identificador_socio AS kind
    FROM socios
)
SELECT cnpj_basico,
    list_sort(list_distinct(list(name))) AS names,
    list_sort(list_distinct(list(document))) AS documents,
    list_sort(list_distinct(list(kind))) AS kinds,
    list({'name': name, 'document': document, 'kind': kind}
        ORDER BY name NULLS FIRST, document NULLS FIRST, kind NULLS FIRST) AS partners,
    count(*) AS partner_count
FROM triples
GROUP BY cnpj_basico
