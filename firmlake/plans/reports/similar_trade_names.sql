-- The similar trade names of each municipality, from all pairs with any trigram in common.
WITH names AS (
    SELECT DISTINCT municipio, trim(regexp_replace(upper(strip_accents(nome_fantasia)), '[^A-Z0-9]+', ' ', 'g')) AS name
    FROM estabelecimentos
), grams AS (
    SELECT municipio, name, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda i: name[i:i + 2])) AS grams
          FROM names)
)
SELECT municipio, a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (municipio, gram)
WHERE a.name < b.name
GROUP BY municipio, a.name, b.name, a.size, b.size
HAVING similarity >= 0.7
