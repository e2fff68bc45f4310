-- All well-formed amounts of each legal form and declared size, in ascending order.
SELECT natureza_juridica, porte_da_empresa, list(amount ORDER BY amount) AS amounts
FROM (
    SELECT DISTINCT cnpj_basico, natureza_juridica, porte_da_empresa,
        replace(capital_social, ',', '.')::DECIMAL(18, 2) AS amount
    FROM empresas
    WHERE regexp_full_match(capital_social, '[0-9]{1,16}(,[0-9]{2})?')
)
GROUP BY ALL
