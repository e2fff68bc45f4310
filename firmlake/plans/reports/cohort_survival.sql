-- Survival to one, three and five years by opening year and size class.
WITH lives AS (
    SELECT cnpj_basico, cnpj_ordem, min(opened) AS opening, max(since) FILTER (situacao_cadastral = '08') AS closure
    FROM ${dated_establishments}
    GROUP BY ALL
), horizons AS (
    SELECT opening, closure, coalesce(nm_porte_obs, 'Nao informado') AS size, unnest([1, 3, 5]) AS years
    FROM lives LEFT JOIN (SELECT DISTINCT cnpj_basico, nm_porte_obs FROM ${company_size_class}) USING (cnpj_basico)
)
SELECT year(opening)::INT AS cohort, size AS nm_porte_obs, years, count(*) AS observed,
    count(*) FILTER ((closure <= opening + to_years(years)) IS NOT TRUE) AS survived, survived / observed AS rate
FROM horizons
WHERE opening + to_years(years) <= '2023-12-31'
GROUP BY 1, 2, 3
