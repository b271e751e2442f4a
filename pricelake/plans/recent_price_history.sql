-- Every priced quote dated since 2025-01-01 (run date 2025-12-27 minus 360 days).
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
)
SELECT cd_produto, dt_referencia, nm_rede, nm_bairro, cd_empresa,
       p_kind AS nm_tipo_preco_varejo, p_retail AS vl_preco_varejo,
       p_label AS nm_tipo_preco_atacado, p_wholesale AS vl_preco_atacado
FROM priced
WHERE dt_referencia >= DATE '2025-12-27' - INTERVAL 360 DAY
