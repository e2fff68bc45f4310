-- The lookup keys that occur more than once.
WITH lookup_rows AS (
    SELECT 'empresas' AS table_name, cnpj_basico AS join_key, [*COLUMNS(*)] AS content FROM empresas
    UNION ALL SELECT 'simples', cnpj_basico, [*COLUMNS(*)] FROM simples
    UNION ALL SELECT 'mun_ibge', cd_reg, [*COLUMNS(*)] FROM mun_ibge
    UNION ALL SELECT 'municipios', cod, [*COLUMNS(*)] FROM municipios
)
SELECT table_name, join_key, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
    CASE WHEN table_name IN ('empresas', 'simples')
        THEN (SELECT count(*) FROM estabelecimentos WHERE cnpj_basico = join_key)
        ELSE (SELECT count(*) FROM estabelecimentos WHERE municipio = join_key)
    END AS establishment_rows
FROM lookup_rows
WHERE join_key IS NOT NULL
GROUP BY table_name, join_key
HAVING count(*) > 1
