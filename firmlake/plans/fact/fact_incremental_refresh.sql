-- The establishment fact, rebuilt in full after the change feed has been merged.
WITH enriching AS (SELECT *, NULL AS changed_at FROM ${establishment_upsert})
SELECT * EXCLUDE (update_id, changed_at) FROM ${enriched_rows}
