-- Monthly chain price index: mean ratio of a chain's lowest monthly price to the product's lower median across chains.
WITH priced AS (
  SELECT nm_rede, cd_produto, CAST(date_trunc('month', dt_referencia) AS DATE) AS month,
         CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
                   ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS price
  FROM quote_history
  WHERE nm_rede IS NOT NULL AND cd_produto IS NOT NULL
),
chain_prices AS (
  SELECT month, nm_rede, cd_produto, min(price) AS price FROM priced WHERE price > 0 GROUP BY ALL
),
medians AS (
  SELECT month, cd_produto, quantile_disc(price, 0.5) AS median
  FROM chain_prices GROUP BY month, cd_produto HAVING count(*) >= 2
)
SELECT c.month, c.nm_rede, CAST(count(*) AS BIGINT) AS n_products,
       avg(CAST(c.price AS DOUBLE) / CAST(m.median AS DOUBLE)) AS price_index
FROM chain_prices c JOIN medians m ON c.month = m.month AND c.cd_produto = m.cd_produto
GROUP BY c.month, c.nm_rede
