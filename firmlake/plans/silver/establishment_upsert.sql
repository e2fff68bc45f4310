-- The establishments after the change feed.
SELECT *, NULL::BIGINT AS update_id FROM estabelecimentos ANTI JOIN estab_updates USING (cnpj_basico, cnpj_ordem)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, removed) FROM ${winning_updates} WHERE NOT removed
