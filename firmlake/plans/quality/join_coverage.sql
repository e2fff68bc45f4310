-- Matches, misses and unused keys of each of the fact's lookups.
WITH offered AS (
    SELECT 'empresas' AS table_name, cnpj_basico AS code FROM empresas
    UNION SELECT 'socios', cnpj_basico FROM socios
    UNION SELECT 'simples', cnpj_basico FROM simples
    UNION SELECT 'mun_ibge', cd_reg FROM mun_ibge
    UNION SELECT 'municipios', cod FROM municipios
), wanted AS (
    SELECT unnest(['empresas', 'socios', 'simples']) AS table_name, cnpj_basico AS code FROM estabelecimentos
    UNION ALL SELECT unnest(['mun_ibge', 'municipios']), municipio FROM estabelecimentos
), paired AS (
    SELECT table_name, code, wanted.table_name IS NOT NULL AS is_wanted, offered.table_name IS NOT NULL AS is_offered
    FROM wanted FULL JOIN offered USING (table_name, code)
)
SELECT table_name,
    count(*) FILTER (is_wanted AND is_offered) AS matched_rows,
    count(*) FILTER (is_wanted AND NOT is_offered) AS unmatched_rows,
    count(DISTINCT code) FILTER (NOT is_offered) AS missing_keys,
    count(DISTINCT code) FILTER (NOT is_wanted) AS unused_keys
FROM (SELECT unnest(['empresas', 'socios', 'simples', 'mun_ibge', 'municipios']) AS table_name)
LEFT JOIN paired USING (table_name)
GROUP BY table_name
