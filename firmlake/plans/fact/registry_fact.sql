-- The establishment fact of the extract.
WITH enriching AS (SELECT *, NULL AS update_id, NULL AS changed_at FROM estabelecimentos)
SELECT * EXCLUDE (update_id, changed_at) FROM ${enriched_rows}
