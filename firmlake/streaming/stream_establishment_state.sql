-- The current state of every changed establishment.
SELECT * EXCLUDE (received_at, removed) FROM ${winning_updates} WHERE NOT removed
