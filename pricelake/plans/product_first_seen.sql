-- First and last survey date of each product, with stores and chains on its first day.
WITH rows AS (SELECT * FROM quote_history WHERE cd_produto IS NOT NULL AND cd_produto <> 0),
span AS (SELECT cd_produto, min(dt_referencia) AS first_seen, max(dt_referencia) AS last_seen FROM rows GROUP BY cd_produto)
SELECT s.cd_produto, s.first_seen,
       CAST(count(DISTINCT r.cd_empresa) AS BIGINT) AS n_stores_first_day,
       CAST(count(DISTINCT r.nm_rede) AS BIGINT) AS n_chains_first_day,
       s.last_seen
FROM span s JOIN rows r ON r.cd_produto = s.cd_produto AND r.dt_referencia = s.first_seen
GROUP BY s.cd_produto, s.first_seen, s.last_seen
