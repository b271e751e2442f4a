-- Runs of consecutive quoted promotion days per store and product (daily feed).
WITH days AS (
  SELECT cd_empresa, cd_produto, dt_referencia,
         coalesce(bool_or(vl_preco_promocao > 0), false) AS on_promotion,
         min(vl_preco_promocao) FILTER (WHERE vl_preco_promocao > 0) AS promo_price
  FROM quote_history
  WHERE nm_origem = 'COTACOES' AND cd_empresa IS NOT NULL AND cd_produto IS NOT NULL
  GROUP BY cd_empresa, cd_produto, dt_referencia
),
runs AS (
  SELECT *, sum(CASE WHEN on_promotion THEN 0 ELSE 1 END) OVER (
    PARTITION BY cd_empresa, cd_produto ORDER BY dt_referencia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM days
)
SELECT cd_empresa, cd_produto, min(dt_referencia) AS dt_inicio, max(dt_referencia) AS dt_fim,
       CAST(count(*) AS BIGINT) AS n_days, min(promo_price) AS min_promo_price
FROM runs WHERE on_promotion
GROUP BY cd_empresa, cd_produto, run
