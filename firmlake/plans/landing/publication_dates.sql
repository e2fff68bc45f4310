-- The release date on each page. Every plain div among the tags that open right before the label matches.
WITH found AS (
    SELECT run_id, unnest(passages) AS passage, generate_subscripts(passages, 1) AS place
    FROM (
        SELECT run_id,
            regexp_extract_all(markup, '(?s)(?:<[^/>][^>]*>)+Data da última extração:.*?(?i:</div>)') AS passages
        FROM ${visible_markup}
    )
), counted AS (
    SELECT run_id, place,
        len(list_filter(
            regexp_extract_all(split_part(passage, 'Data da', 1), '(?i)<div[^>]*>'),
            lambda tag: NOT regexp_matches(tag, '(?i)\s(class|temprop)\b')
        )) AS divs,
        trim(split_part(regexp_replace(passage, '<[^>]*>', '', 'g'), ':', 2), E' \t\r\n') AS stated
    FROM found
), last_stated AS (
    SELECT run_id, sum(divs) AS divs, arg_max(stated, place) AS published_text
    FROM counted WHERE divs > 0 GROUP BY run_id
)
SELECT run_id, coalesce(divs, 0)::INT AS matches, published_text,
    CASE WHEN regexp_full_match(published_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(published_text, '%d/%m/%Y')::DATE END AS published
FROM landing_runs LEFT JOIN last_stated USING (run_id)
