-- Activity per store: first and last date, active days, quotes and distinct products.
SELECT cd_empresa, min(dt_referencia) AS first_seen, max(dt_referencia) AS last_seen,
       CAST(count(DISTINCT dt_referencia) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS n_quotes,
       CAST(count(DISTINCT cd_produto) AS BIGINT) AS n_products
FROM quote_history WHERE cd_empresa IS NOT NULL GROUP BY cd_empresa
