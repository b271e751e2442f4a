-- Legacy product name, description and pack texts built from name, quantity and unit.
WITH d AS (SELECT DISTINCT produto, qtd_embalagem, unidade_sigla FROM legacy_dumps)
SELECT produto, qtd_embalagem, unidade_sigla,
  upper(produto) AS nm_produto,
  produto || ' -' || qtd_embalagem || ' ' || unidade_sigla AS nm_descricao_original,
  replace(qtd_embalagem || ' ' || unidade_sigla, '.0', '') AS nm_tipo
FROM d
