-- The companies that reach themselves, from the transitive closure of ownership.
WITH RECURSIVE stakes AS ${holdings},
reach (owner, company) AS (
    FROM stakes
    UNION
    SELECT reach.owner, stakes.company FROM reach JOIN stakes ON stakes.owner = reach.company
)
SELECT down.owner AS cnpj_basico, min(down.company) AS ring_id, count(*) AS ring_size,
    down.owner IN (SELECT owner FROM stakes WHERE owner = company) AS owns_itself
FROM reach down JOIN reach up ON up.owner = down.company AND up.company = down.owner
GROUP BY down.owner
