-- The new companies of each month of 2023 and of a year before, for the states that have an earlier one.
SELECT uf, make_date(2023, season, 1) AS first_day,
    count(DISTINCT cnpj_basico) FILTER (year(opened) = 2023 AND month(opened) = season) AS actual,
    count(DISTINCT cnpj_basico) FILTER (year(opened) = 2022 AND month(opened) = season) AS last_year
FROM (SELECT *, unnest(range(1, 13)) AS season FROM ${dated_establishments})
WHERE identificador = '1' AND uf IS NOT NULL
GROUP BY uf, season
HAVING min(year(opened)) < 2023
