-- The companies without a size class, by cause and by the class that tidier codes would give them.
WITH tidied AS (
    SELECT cnpj_basico, porte_da_empresa AS written, ltrim(trim(porte_da_empresa), '0') AS size,
        trim(natureza_juridica) AS form, upper(trim(opcao_simples)) AS simplified, upper(trim(opcao_mei)) AS micro
    FROM ${company_size_class}
    WHERE nm_porte_obs = 'Nao informado'
)
SELECT
    CASE
        WHEN coalesce(size, '') = '' THEN 'size_not_declared'
        WHEN size NOT IN ('1', '2', '3', '4', '5') THEN 'unknown_size_code'
        WHEN size <> written THEN 'padded_size_code'
        ELSE 'unreadable_tax_option'
    END AS cause,
    coalesce(
        map {'1': 'GOV', '3': 'SFL'}[form[1]],
        if(form = '2135' AND micro = 'S', 'MEI', NULL),
        map {'1': 'Micro', '2': 'Micro', '3': 'Pequena', '4': 'Pequena'}[size],
        if(size = '5', map {'S': 'Pequena', 'N': 'Média e grande', '': 'Média e grande'}[ifnull(simplified, '')], NULL)
    ) AS recovered_class,
    count(DISTINCT cnpj_basico) AS companies
FROM tidied
GROUP BY ALL
