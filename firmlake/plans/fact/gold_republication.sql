-- What changes for the readers of the fact when the refreshed one replaces that of the extract.
WITH editions AS (
    SELECT *, 1 AS earlier, 0 AS later FROM ${registry_fact}
    UNION ALL
    SELECT *, 0, 1 FROM ${fact_incremental_refresh}
), counted AS (
    SELECT * EXCLUDE (earlier, later), sum(earlier) AS before, sum(later) AS after FROM editions GROUP BY ALL
)
SELECT uf, nm_porte_obs, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
    sum(greatest(after - before, 0))::BIGINT AS rows_added, sum(greatest(before - after, 0))::BIGINT AS rows_removed
FROM counted
GROUP BY uf, nm_porte_obs
