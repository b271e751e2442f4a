-- Newest legacy full dump to silver quotes, one per valid row, repeats kept.
WITH newest AS (
  SELECT MAX(make_date(year, month, day)) AS d FROM legacy_dumps
),
dump AS (
  SELECT l.*, coalesce(CASE WHEN regexp_full_match(replace(trim(l.preco_encontrado), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(replace(trim(l.preco_encontrado), ',', '.') AS DECIMAL(11, 2)) END, CAST(0 AS DECIMAL(11, 2))) AS price
  FROM legacy_dumps l JOIN newest n ON make_date(l.year, l.month, l.day) = n.d
),
legacy AS (
  SELECT
    CASE WHEN regexp_full_match(data_pesquisa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_pesquisa AS DATE) END AS dt_referencia,
    'BASE COMPLETA' AS nm_origem,
    CASE WHEN regexp_full_match(regexp_replace(id_empresa, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(id_empresa, '^\s+|\s+$', '', 'g') AS INTEGER) END AS cd_empresa,
    translate(upper(rede), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC') AS nm_rede,
    translate(upper(bairro), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC') AS nm_bairro,
    translate(replace(replace(replace(upper(endereco_rua), 'RUA', 'R.'), 'AVENIDA', 'AV.'), 'ROD. ', ''), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC')
      AS nm_endereco_logradouro,
    endereco_numero AS nm_endereco_numero,
    coalesce(CASE WHEN regexp_full_match(regexp_replace(id_produto_classificacao, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(id_produto_classificacao, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS cd_categoria,
    coalesce(CASE WHEN regexp_full_match(regexp_replace(id_produto, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(id_produto, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS cd_produto,
    upper(produto) AS nm_produto,
    'NÃO INFORMADA' AS nm_marca,
    replace(qtd_embalagem || ' ' || unidade_sigla, '.0', '') AS nm_tipo,
    produto || ' -' || qtd_embalagem || ' ' || unidade_sigla AS nm_descricao_original,
    price AS vl_preco_regular,
    CAST(0 AS DECIMAL(10, 2)) AS vl_preco_atacado,
    CAST(0 AS DECIMAL(10, 0)) AS vl_preco_atacado_quantidade,
    CAST(0 AS DECIMAL(10, 2)) AS vl_preco_promocao,
    CAST(0 AS DECIMAL(10, 2)) AS vl_preco_fidelidade
  FROM dump
  WHERE data_pesquisa > '2022-09-26' AND price > 0
)
SELECT * FROM legacy
