-- The download links of each page in order, with their landing folders.
WITH anchors AS (
    SELECT run_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
    FROM (
        SELECT run_id, regexp_extract_all(markup, '(?i)<a\s(?:"[^"]*"|''[^'']*''|[^>])*>') AS tags
        FROM ${visible_markup}
    )
), attributes AS (
    SELECT run_id, place,
        regexp_extract(tag, '(?i)\shref=("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS quoted_href,
        regexp_extract(tag, '(?i)\sclass=("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS quoted_class
    FROM anchors
), links AS (
    SELECT run_id, place, trim(quoted_href, '"''') AS href
    FROM attributes
    WHERE quoted_href <> '' AND 'external-link' IN string_split(trim(quoted_class, '"'''), ' ')
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY place) - 1)::INT AS pos, href,
    CASE
        WHEN contains(href, 'EMPRE') THEN 'Empresas'
        WHEN contains(href, 'ESTABE') THEN 'Estabelecimento'
        WHEN contains(href, 'SOCIO') THEN 'Socios'
        WHEN EXISTS (SELECT 1 FROM dim_map WHERE contains(href, token)) THEN 'Dimensoes'
    END AS folder
FROM links
