-- The municipality codes in use that are malformed, unresolved, ambiguous or spread over several states.
WITH usual AS (
    SELECT DISTINCT ON (municipio) municipio AS code, uf AS usual_uf
    FROM estabelecimentos
    WHERE uf IS NOT NULL
    GROUP BY municipio, uf
    ORDER BY count(*) DESC, uf
), codes AS (
    SELECT municipio, descricao AS nm_mun, count(*) AS establishment_rows, usual_uf,
        count(*) FILTER (uf <> usual_uf) AS other_uf_rows,
        (SELECT count(DISTINCT cd7_ibge) FROM mun_ibge WHERE cd_reg = municipio) AS official_codes
    FROM estabelecimentos
    LEFT JOIN usual ON code IS NOT DISTINCT FROM municipio
    LEFT JOIN municipios ON cod = municipio
    GROUP BY municipio, descricao, usual_uf
)
SELECT * EXCLUDE (official_codes), list_filter([
    CASE WHEN regexp_full_match(municipio, '[0-9]{4}') IS NOT TRUE THEN 'malformed_code' END,
    CASE WHEN nm_mun IS NULL THEN 'no_name' END,
    CASE WHEN official_codes = 0 THEN 'no_official_code' WHEN official_codes > 1 THEN 'several_official_codes' END,
    CASE WHEN other_uf_rows > 0 THEN 'several_states' END
], lambda problem: problem IS NOT NULL) AS problems
FROM codes
WHERE len(problems) > 0
