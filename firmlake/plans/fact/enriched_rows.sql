-- The fact rows of the relation "enriching", which the enclosing statement defines, with its lineage columns.
SELECT update_id, changed_at,
    cnpj_basico || cnpj_ordem || cnpj_dv AS nu_cnpj, cnpj_basico AS nu_cnpj_raiz,
    porte_da_empresa, nm_porte_obs, nm_porte_receita, identificador AS nm_identificador_filia_matriz,
    nome_fantasia, razao_social_nome_empresarial AS razao_social,
    situacao_cadastral, cod_motivo_situacao_cadastral AS cd_motivo_situacao_cadastral,
    dt_inicio_atividade AS dt_inicio_atividadfe,
    cod_cnae_fiscal_principal AS cd_cnae_fiscal_principal, cod_cnae_fiscal_secundaria AS cd_cnae_fiscal_secundaria,
    tipo_de_logradouro AS tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf,
    municipio AS cd_mun_reg, descricao AS nm_mun, cd7_ibge AS cd_mun_ibg,
    ddd_1, telefone_1, ddd_2, telefone_2, correio_eletronico, dt_situacao_cadastral, opcao_simples, opcao_mei,
    nome_socios, cnpj_cpf_socios, cod_identificador_socios AS cd_identificador_socios
FROM enriching
LEFT JOIN empresas USING (cnpj_basico)
LEFT JOIN ${partner_lists} USING (cnpj_basico)
LEFT JOIN simples USING (cnpj_basico)
LEFT JOIN mun_ibge ON cd_reg = municipio
LEFT JOIN municipios ON cod = municipio
JOIN ${size_decisions} ON evidence IS NOT DISTINCT FROM [natureza_juridica, porte_da_empresa, opcao_simples, opcao_mei]
