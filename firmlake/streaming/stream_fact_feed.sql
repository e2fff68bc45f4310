-- The fact rows of every update that is no removal.
WITH enriching AS (SELECT DISTINCT * FROM estab_updates WHERE NOT removed)
SELECT * FROM ${enriched_rows}
