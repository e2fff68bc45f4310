-- Each person's companies, states and fellow partners.
WITH seats AS ${person_seats},
fellows AS (
    SELECT seats.person, count(DISTINCT other.person) - 1 AS co_partners
    FROM seats JOIN seats other USING (cnpj_basico)
    GROUP BY ALL
)
SELECT nome_socio, cnpj_cpf_socio, count(DISTINCT seats.cnpj_basico) AS companies,
    count(DISTINCT active.cnpj_basico) AS active_companies, count(DISTINCT uf) AS states, co_partners,
    min(joined) AS first_joined
FROM seats JOIN fellows USING (person)
LEFT JOIN estabelecimentos active ON active.cnpj_basico = seats.cnpj_basico AND situacao_cadastral = '02'
GROUP BY ALL
