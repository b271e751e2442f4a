-- Monthly retail price summary per product.
WITH priced AS (
  SELECT cd_produto, date_trunc('month', dt_referencia) AS month, cd_empresa, CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS price
  FROM quote_history WHERE cd_produto IS NOT NULL
)
SELECT cd_produto, CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_quotes,
       CAST(count(DISTINCT cd_empresa) AS BIGINT) AS n_stores, min(price) AS min_price, max(price) AS max_price,
       CAST(avg(price) AS DOUBLE) AS mean_price
FROM priced WHERE price IS NOT NULL
GROUP BY cd_produto, month
