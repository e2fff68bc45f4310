-- The establishment fact after one row has been chosen for every repeated key.
WITH enriching AS (
    SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) *, NULL AS update_id, NULL AS changed_at
    FROM ${dated_establishments} AS whole_row
    ORDER BY since DESC NULLS LAST, COLUMNS(whole_row.*) DESC NULLS LAST
), empresas AS (
    SELECT DISTINCT ON (cnpj_basico) * FROM main.empresas ORDER BY ALL DESC NULLS LAST
), simples AS (
    SELECT DISTINCT ON (cnpj_basico) * FROM main.simples ORDER BY ALL DESC NULLS LAST
), mun_ibge AS (
    SELECT cd_reg, min(cd7_ibge) AS cd7_ibge FROM main.mun_ibge GROUP BY cd_reg
)
SELECT * EXCLUDE (update_id, changed_at) FROM ${enriched_rows}
