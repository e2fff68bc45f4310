-- Each run's page without comments and scripts, its common entities decoded. Patterns are no HTML
-- parser: the statements that build on this one hold for well-formed pages like the publisher's.
SELECT run_id,
    regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g')
        .replace('&uacute;', 'ú').replace('&ccedil;', 'ç').replace('&#227;', 'ã').replace('&amp;', '&') AS markup
FROM landing_runs
