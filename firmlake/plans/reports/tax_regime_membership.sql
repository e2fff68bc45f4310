-- Entries, exits and year-end members of each tax regime.
WITH written AS (
    SELECT 'simples' AS regime, cnpj_basico, [dt_opcao_simples, dt_exclusao_simples] AS texts FROM simples
    UNION ALL SELECT 'mei', cnpj_basico, [dt_opcao_mei, dt_exclusao_mei] FROM simples
), parsed AS (
    SELECT *, list_transform(texts, lambda text: CASE WHEN regexp_full_match(text, '[0-9]{8}') AND text >= '0001'
        THEN try_strptime(text, '%Y%m%d')::DATE END) AS bounds
    FROM written
), spells AS (
    SELECT regime, cnpj_basico, bounds[1] AS began, bounds[2] AS ended
    FROM parsed WHERE began IS NOT NULL AND (ended < began) IS NOT TRUE
)
SELECT regime, year::INT AS year,
    count(DISTINCT cnpj_basico) FILTER (year(began) = year) AS entered,
    count(DISTINCT cnpj_basico) FILTER (year(ended) = year) AS exited,
    count(DISTINCT cnpj_basico)
        FILTER (began <= make_date(year, 12, 31) AND (ended IS NULL OR ended > make_date(year, 12, 31))) AS members
FROM (SELECT regime, unnest(range(year(min(began)), 2024)) AS year FROM spells GROUP BY regime)
JOIN spells USING (regime)
GROUP BY ALL
