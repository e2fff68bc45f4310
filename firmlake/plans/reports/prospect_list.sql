-- The reachable active small businesses, numbered within each municipality.
WITH prospects AS (
    SELECT DISTINCT municipio, cnpj_basico, cnpj_ordem, opened,
        CASE WHEN contains(correio_eletronico, '@') THEN lower(trim(correio_eletronico, ' ')) END AS email,
        CASE WHEN regexp_full_match(ddd_1 || '-' || telefone_1, '[0-9]{2}-[0-9]{8,9}') AND trim(telefone_1, '0') <> ''
            THEN ddd_1 || telefone_1 END AS phone
    FROM ${dated_establishments}
    WHERE situacao_cadastral = '02'
        AND cnpj_basico IN (SELECT cnpj_basico FROM ${company_size_class}
                            WHERE nm_porte_obs IN ('MEI', 'Micro', 'Pequena'))
)
SELECT municipio,
    row_number() OVER (PARTITION BY municipio
        ORDER BY opened DESC NULLS LAST, cnpj_basico, cnpj_ordem, email NULLS LAST, phone NULLS LAST) AS position,
    cnpj_basico, cnpj_ordem, opened, email, phone
FROM prospects
WHERE coalesce(email, phone) IS NOT NULL
