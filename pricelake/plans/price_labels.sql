-- Every quote with its retail kind and price, wholesale label and price.
SELECT
  dt_referencia,
  cd_empresa,
  cd_produto,
  CASE WHEN vl_preco_promocao > 0 THEN 'PROMOCAO'
       WHEN vl_preco_fidelidade > 0 THEN 'FIDELIDADE'
       ELSE 'REGULAR' END AS nm_tipo_preco_varejo,
  CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
            WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
            ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS vl_preco_varejo,
  CASE WHEN vl_preco_atacado > 0
            AND vl_preco_atacado NOT IN (vl_preco_regular, vl_preco_promocao, vl_preco_fidelidade)
            AND vl_preco_atacado_quantidade > 0
         THEN 'LEVANDO ' || CAST(vl_preco_atacado_quantidade AS VARCHAR)
       WHEN vl_preco_atacado > 0
            AND vl_preco_atacado NOT IN (vl_preco_regular, vl_preco_promocao, vl_preco_fidelidade)
            AND vl_preco_atacado_quantidade = 0
         THEN 'LEVANDO QUANTIDADE NÃO INFORMADA'
       ELSE 'MESMO DE VAREJO' END AS nm_tipo_preco_atacado,
  CAST(CASE WHEN vl_preco_atacado > 0 THEN vl_preco_atacado
            WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
            WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
            ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS vl_preco_atacado
FROM quote_history
