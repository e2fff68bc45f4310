-- Completeness and variety of each column of a fact that has rows.
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count, count(DISTINCT cell) AS distinct_count,
    min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length
FROM ${registry_fact} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
