-- Foreign participation by country.
WITH stakes AS (
    SELECT cod_pais,
        company NOT IN (SELECT cnpj_basico FROM socios WHERE cod_identificador_socio IS DISTINCT FROM '3') AS wholly,
        (SELECT count(DISTINCT cnpj_ordem) FROM estabelecimentos
         WHERE cnpj_basico = company AND situacao_cadastral = '02')
            AS active
    FROM (SELECT DISTINCT cod_pais, cnpj_basico AS company FROM socios WHERE cod_identificador_socio = '3')
)
SELECT cod_pais, descricao AS country, count(*) AS companies, count(*) FILTER (wholly) AS wholly_foreign,
    sum(active)::BIGINT AS active_establishments
FROM stakes LEFT JOIN codigos ON lista = 'pais' AND cod = cod_pais
GROUP BY ALL
