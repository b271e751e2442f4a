-- Quotes the newest legacy dump added, removed or repriced against the previous one.
WITH dumps AS (
  SELECT DISTINCT make_date(year, month, day) AS d FROM legacy_dumps ORDER BY d DESC LIMIT 2
),
ranked AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS r FROM dumps),
keyed AS (
  SELECT l.data_pesquisa, l.id_empresa, l.id_produto, k.r,
         min(CASE WHEN coalesce(CASE WHEN regexp_full_match(replace(trim(l.preco_encontrado), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(replace(trim(l.preco_encontrado), ',', '.') AS DECIMAL(11, 2)) END, CAST(0 AS DECIMAL(11, 2))) > 0 THEN coalesce(CASE WHEN regexp_full_match(replace(trim(l.preco_encontrado), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(replace(trim(l.preco_encontrado), ',', '.') AS DECIMAL(11, 2)) END, CAST(0 AS DECIMAL(11, 2))) END) AS price
  FROM legacy_dumps l JOIN ranked k ON make_date(l.year, l.month, l.day) = k.d
  WHERE l.data_pesquisa IS NOT NULL AND l.id_empresa IS NOT NULL AND l.id_produto IS NOT NULL
  GROUP BY l.data_pesquisa, l.id_empresa, l.id_produto, k.r
),
new AS (SELECT * FROM keyed WHERE r = 1),
old AS (SELECT * FROM keyed WHERE r = 2)
SELECT coalesce(n.data_pesquisa, o.data_pesquisa) AS data_pesquisa,
       coalesce(n.id_empresa, o.id_empresa) AS id_empresa,
       coalesce(n.id_produto, o.id_produto) AS id_produto,
       CASE WHEN o.r IS NULL THEN 'ADDED' WHEN n.r IS NULL THEN 'REMOVED' ELSE 'REPRICED' END AS change_kind,
       o.price AS old_price, n.price AS new_price
FROM new n FULL OUTER JOIN old o
  ON n.data_pesquisa = o.data_pesquisa AND n.id_empresa = o.id_empresa AND n.id_produto = o.id_produto
WHERE o.r IS NULL OR n.r IS NULL OR o.price IS DISTINCT FROM n.price
