-- The companies in the simplified tax regime that own another company or are owned by one.
WITH stakes AS (FROM ${holdings} WHERE owner <> company)
SELECT DISTINCT cnpj_basico,
    (SELECT count(*) FROM stakes WHERE company = cnpj_basico) AS corporate_owners,
    (SELECT count(*) FROM stakes WHERE owner = cnpj_basico) AS holdings
FROM simples
WHERE opcao_simples = 'S' AND cnpj_basico IN (SELECT unnest([owner, company]) FROM stakes)
