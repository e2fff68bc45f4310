-- Whether each company closed within three years of opening; null if it is too young to tell.
SELECT cnpj_basico, right(cnpj_basico, 1) IN ('0', '1') AS held_out,
    CASE WHEN min(opened) <= DATE '2020-12-31'
        THEN (min(since) FILTER (situacao_cadastral = '08') <= min(opened) + INTERVAL 3 YEAR) IS TRUE
    END AS closed_early
FROM ${dated_establishments}
WHERE identificador = '1'
GROUP BY cnpj_basico
HAVING count(opened) > 0
