-- The establishment rows that break a rule, with the rules they break.
WITH remainders AS (
    SELECT *, cnpj_basico || cnpj_ordem || cnpj_dv AS number,
        list_transform([13, 14], lambda at_: list_sum(
            list_transform(range(1, at_), lambda back: try_cast(number[at_ - back] AS INT) * ((back - 1) % 8 + 2))
        ) % 11) AS remainders
    FROM ${dated_establishments}
), checked AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, list_filter([
        CASE WHEN (regexp_full_match(cnpj_basico || '.' || cnpj_ordem, '[0-9]{8}\.[0-9]{4}') AND cnpj_dv =
            array_to_string(list_transform(remainders, lambda r: if(r < 2, 0, 11 - r)), '')) IS NOT TRUE
            THEN 'cnpj' END,
        CASE WHEN opened IS NULL THEN 'start_date' END,
        CASE WHEN since IS NULL THEN 'status_date' END,
        CASE WHEN since < opened THEN 'date_order' END,
        CASE WHEN (situacao_cadastral IN ('01', '02', '03', '04', '08')) IS NOT TRUE THEN 'status' END,
        CASE WHEN regexp_full_match(cep, '[0-9]{8}') IS NOT TRUE THEN 'cep' END,
        CASE WHEN cod IS NULL THEN 'municipio' END
    ], lambda rule: rule IS NOT NULL) AS failed
    FROM remainders LEFT JOIN municipios ON cod = municipio
)
SELECT * FROM checked WHERE len(failed) > 0
