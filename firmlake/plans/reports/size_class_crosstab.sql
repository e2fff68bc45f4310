-- The companies per official size and observed class.
SELECT *, companies / sum(companies) OVER (PARTITION BY nm_porte_receita) AS share
FROM (SELECT nm_porte_receita, nm_porte_obs, count(DISTINCT cnpj_basico) AS companies
      FROM ${company_size_class} GROUP BY ALL)
