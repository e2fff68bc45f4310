-- The last update of each establishment.
SELECT * FROM estab_updates
QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY changed_at DESC, update_id DESC) = 1
