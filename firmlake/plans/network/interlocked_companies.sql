-- The pairs of companies with at least two people in common.
WITH seats AS (SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS size FROM ${person_seats})
SELECT a.cnpj_basico AS company_a, b.cnpj_basico AS company_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM seats a JOIN seats b USING (person)
WHERE a.cnpj_basico < b.cnpj_basico
GROUP BY a.cnpj_basico, b.cnpj_basico, a.size, b.size
HAVING count(*) >= 2
