-- Every company row with each of its tax option rows, classified by size.
SELECT cnpj_basico, natureza_juridica, porte_da_empresa, opcao_simples, opcao_mei, nm_porte_obs, nm_porte_receita
FROM empresas
LEFT JOIN simples USING (cnpj_basico)
JOIN ${size_decisions} ON evidence IS NOT DISTINCT FROM [natureza_juridica, porte_da_empresa, opcao_simples, opcao_mei]
