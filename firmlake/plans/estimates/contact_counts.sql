-- The exact number of occurrences of every e-mail and phone, and the total of its kind.
WITH phones AS (
    SELECT unnest([ddd_1, ddd_2]) AS area, unnest([telefone_1, telefone_2]) AS line FROM estabelecimentos
), contacts (kind, contact) AS (
    SELECT 'email', lower(trim(correio_eletronico)) FROM estabelecimentos WHERE contains(correio_eletronico, '@')
    UNION ALL
    SELECT 'phone', area || line
    FROM phones
    WHERE regexp_full_match(area || '-' || line, '[0-9]{2}-[0-9]{8,9}') AND trim(line, '0') <> ''
)
SELECT kind, contact, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total
FROM contacts
GROUP BY kind, contact
