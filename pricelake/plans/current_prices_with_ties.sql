-- Every quote on the newest date of its chain, district and product.
WITH priced AS (
  SELECT
    q.*,
    CASE WHEN vl_preco_promocao > 0 THEN 'PROMOCAO'
         WHEN vl_preco_fidelidade > 0 THEN 'FIDELIDADE'
         ELSE 'REGULAR' END AS p_kind,
    CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
              WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
              ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS p_retail,
    CASE WHEN vl_preco_atacado > 0
              AND vl_preco_atacado NOT IN (vl_preco_regular, vl_preco_promocao, vl_preco_fidelidade)
              AND vl_preco_atacado_quantidade > 0
           THEN 'LEVANDO ' || CAST(vl_preco_atacado_quantidade AS VARCHAR)
         WHEN vl_preco_atacado > 0
              AND vl_preco_atacado NOT IN (vl_preco_regular, vl_preco_promocao, vl_preco_fidelidade)
              AND vl_preco_atacado_quantidade = 0
           THEN 'LEVANDO QUANTIDADE NÃO INFORMADA'
         ELSE 'MESMO DE VAREJO' END AS p_label,
    CAST(CASE WHEN vl_preco_atacado > 0 THEN vl_preco_atacado
              WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
              WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
              ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS p_wholesale
  FROM quote_history q
),
newest AS (
  SELECT nm_rede, nm_bairro, cd_produto, MAX(dt_referencia) AS d
  FROM quote_history
  GROUP BY nm_rede, nm_bairro, cd_produto
)
SELECT p.nm_rede, p.nm_bairro, p.cd_produto, n.d AS dt_ultima_atualizacao,
       p.p_kind AS nm_tipo_preco_varejo, p.p_retail AS vl_preco_varejo,
       p.p_label AS nm_tipo_preco_atacado, p.p_wholesale AS vl_preco_atacado
FROM priced p
JOIN newest n
  ON p.nm_rede = n.nm_rede AND p.nm_bairro = n.nm_bairro
 AND p.cd_produto = n.cd_produto AND p.dt_referencia = n.d
