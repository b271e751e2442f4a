-- Survey dates quoted by both feeds: rows per feed and stores with rows of both.
WITH per_date AS (
  SELECT dt_referencia,
         count(*) FILTER (WHERE nm_origem = 'COTACOES') AS daily_rows,
         count(*) FILTER (WHERE nm_origem = 'BASE COMPLETA') AS legacy_rows
  FROM quote_history GROUP BY dt_referencia
),
both_stores AS (
  SELECT dt_referencia, count(*) AS stores_in_both FROM (
    SELECT dt_referencia, cd_empresa FROM quote_history WHERE cd_empresa IS NOT NULL
    GROUP BY dt_referencia, cd_empresa
    HAVING count(*) FILTER (WHERE nm_origem = 'COTACOES') > 0 AND count(*) FILTER (WHERE nm_origem = 'BASE COMPLETA') > 0
  ) s GROUP BY dt_referencia
)
SELECT p.dt_referencia, CAST(p.daily_rows AS BIGINT) AS daily_rows, CAST(p.legacy_rows AS BIGINT) AS legacy_rows,
       CAST(coalesce(b.stores_in_both, 0) AS BIGINT) AS stores_in_both
FROM per_date p LEFT JOIN both_stores b ON p.dt_referencia = b.dt_referencia
WHERE p.daily_rows > 0 AND p.legacy_rows > 0
