-- The active establishments per municipality, with a column per size class.
WITH classed AS (
    SELECT municipio, (cnpj_basico, cnpj_ordem) AS unit, coalesce(nm_porte_obs, 'Nao informado') AS size
    FROM estabelecimentos LEFT JOIN ${company_size_class} USING (cnpj_basico)
    WHERE situacao_cadastral = '02'
)
SELECT municipio,
    (SELECT descricao FROM municipios WHERE cod = municipio) AS nm_mun,
    (SELECT min(cd7_ibge) FROM mun_ibge WHERE cd_reg = municipio) AS cd_mun_ibg,
    count(DISTINCT unit) FILTER (size = 'GOV') AS gov,
    count(DISTINCT unit) FILTER (size = 'SFL') AS sfl,
    count(DISTINCT unit) FILTER (size = 'MEI') AS mei,
    count(DISTINCT unit) FILTER (size = 'Micro') AS micro,
    count(DISTINCT unit) FILTER (size = 'Pequena') AS pequena,
    count(DISTINCT unit) FILTER (size = 'Média e grande') AS media_grande,
    count(DISTINCT unit) FILTER (size = 'Nao informado') AS nao_informado,
    count(DISTINCT unit) AS total
FROM classed
GROUP BY municipio
