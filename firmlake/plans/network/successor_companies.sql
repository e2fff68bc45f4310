-- The companies opened within a year after a partner closed another in the same place and activity.
WITH ventures AS (
    SELECT * FROM ${dated_establishments} JOIN ${person_seats} USING (cnpj_basico)
    WHERE identificador = '1' AND municipio <> '' AND cod_cnae_fiscal_principal <> ''
), pairs AS (
    SELECT later.cnpj_basico, earlier.cnpj_basico AS predecessor, (later.opened - earlier.since)::INT AS gap
    FROM ventures later JOIN ventures earlier USING (person, municipio, cod_cnae_fiscal_principal)
    WHERE later.cnpj_basico <> earlier.cnpj_basico AND earlier.situacao_cadastral = '08' AND gap BETWEEN 0 AND 365
)
SELECT cnpj_basico, count(DISTINCT predecessor) AS predecessors,
    first(predecessor ORDER BY gap, predecessor) AS nearest_predecessor, min(gap) AS gap_days
FROM pairs
GROUP BY cnpj_basico
