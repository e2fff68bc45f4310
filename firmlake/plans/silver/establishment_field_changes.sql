-- What each establishment's last update changes in the extract.
WITH winners AS ${winning_updates},
old_cells AS (
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (cnpj_basico, cnpj_ordem))))
), new_cells AS (
    FROM (SELECT * EXCLUDE (update_id, changed_at, received_at, removed) FROM winners)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (cnpj_basico, cnpj_ordem))))
), differing AS (
    SELECT cnpj_basico, cnpj_ordem, list(name ORDER BY name) AS names
    FROM (FROM new_cells EXCEPT FROM old_cells)
    GROUP BY ALL
)
SELECT cnpj_basico, cnpj_ordem,
    CASE
        WHEN known IS NULL AND NOT removed THEN 'inserted'
        WHEN known AND removed THEN 'removed'
        WHEN known AND names IS NOT NULL THEN 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN names ELSE [] END AS changed_columns,
    update_id
FROM winners
LEFT JOIN differing USING (cnpj_basico, cnpj_ordem)
LEFT JOIN (SELECT DISTINCT cnpj_basico, cnpj_ordem, true AS known FROM estabelecimentos) USING (cnpj_basico, cnpj_ordem)
WHERE change IS NOT NULL
