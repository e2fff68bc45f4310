-- The addresses with active establishments of several companies.
SELECT municipio, trim(regexp_replace(upper(strip_accents(logradouro)), '[^A-Z0-9]+', ' ', 'g')) AS street,
    ltrim(numero, '0') AS house_number,
    count(DISTINCT cnpj_basico) AS companies, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments
FROM estabelecimentos
WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND regexp_full_match(numero, '[0-9]+')
    AND street <> '' AND house_number <> ''
GROUP BY ALL
HAVING companies >= 2
