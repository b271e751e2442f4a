-- Daily retail price spread of each product across stores (daily feed).
WITH priced AS (
  SELECT cd_produto, dt_referencia, cd_empresa, CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS price
  FROM quote_history WHERE nm_origem = 'COTACOES' AND cd_produto IS NOT NULL
)
SELECT cd_produto, dt_referencia, CAST(count(DISTINCT cd_empresa) AS BIGINT) AS n_stores, CAST(count(*) AS BIGINT) AS n_quotes,
       min(price) AS min_price, max(price) AS max_price,
       CASE WHEN min(price) <> 0 THEN (CAST(max(price) AS DOUBLE) - CAST(min(price) AS DOUBLE)) / CAST(min(price) AS DOUBLE) * 100 END AS spread_pct
FROM priced WHERE price IS NOT NULL
GROUP BY cd_produto, dt_referencia
