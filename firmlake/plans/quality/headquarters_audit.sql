-- The companies whose head offices are not in order.
WITH premises AS (
    SELECT cnpj_basico, cnpj_ordem,
        bool_or(identificador = '1') IS TRUE AS head, bool_or(situacao_cadastral = '02') IS TRUE AS active
    FROM estabelecimentos
    GROUP BY ALL
)
SELECT cnpj_basico, count(*) AS establishments, count(*) FILTER (head) AS head_offices,
    count(*) FILTER (active AND NOT head) AS active_branches,
    CASE
        WHEN head_offices = 0 THEN 'no_head_office'
        WHEN head_offices > 1 THEN 'several_head_offices'
        WHEN bool_or(head AND NOT active) AND active_branches > 0 THEN 'inactive_head_office'
    END AS problem
FROM premises
GROUP BY cnpj_basico
HAVING problem IS NOT NULL
