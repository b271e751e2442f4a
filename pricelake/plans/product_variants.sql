-- Every (product, name, pack, brand) with its greatest description and its last date.
SELECT cd_produto, nm_produto, nm_tipo, nm_marca,
       MAX(nm_descricao_original) AS nm_descricao_original,
       MAX(dt_referencia) AS dt_ultima_atualizacao
FROM quote_history
GROUP BY cd_produto, nm_produto, nm_tipo, nm_marca
