-- Quotes priced over 5 times, or under a fifth of, the product's lower median that day (3+ quotes).
WITH priced AS (
  SELECT dt_referencia, cd_empresa, cd_produto, CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS price
  FROM quote_history WHERE cd_produto IS NOT NULL
),
positive AS (SELECT * FROM priced WHERE price > 0),
medians AS (
  SELECT cd_produto, dt_referencia, quantile_disc(price, 0.5) AS median_price
  FROM positive GROUP BY cd_produto, dt_referencia HAVING count(*) >= 3
)
SELECT p.dt_referencia, p.cd_empresa, p.cd_produto, p.price AS vl_preco_varejo,
       CAST(m.median_price AS DECIMAL(11, 2)) AS median_price,
       CAST(p.price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM positive p JOIN medians m ON p.cd_produto = m.cd_produto AND p.dt_referencia = m.dt_referencia
WHERE p.price > m.median_price * 5 OR p.price * 5 < m.median_price
