-- Changes of a store's daily retail price for a product between consecutive priced days.
WITH per_day AS (
  SELECT cd_empresa, cd_produto, dt_referencia, min(CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade ELSE vl_preco_regular END AS DECIMAL(11, 2))) AS price
  FROM quote_history
  WHERE nm_origem = 'COTACOES' AND cd_empresa IS NOT NULL AND cd_produto IS NOT NULL
  GROUP BY cd_empresa, cd_produto, dt_referencia
),
paired AS (
  SELECT *, lag(dt_referencia) OVER w AS dt_anterior, lag(price) OVER w AS old_price
  FROM per_day WHERE price IS NOT NULL
  WINDOW w AS (PARTITION BY cd_empresa, cd_produto ORDER BY dt_referencia)
)
SELECT cd_empresa, cd_produto, dt_referencia, dt_anterior, old_price AS vl_preco_anterior, price AS vl_preco_atual,
       CASE WHEN old_price <> 0 THEN (CAST(price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE) * 100 END AS change_pct
FROM paired
WHERE dt_anterior IS NOT NULL AND old_price <> price
