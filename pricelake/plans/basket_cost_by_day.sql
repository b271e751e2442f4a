WITH priced AS (
    SELECT nm_rede, cd_categoria, cd_produto, dt_referencia,
           CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
                WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
                ELSE vl_preco_regular END AS price
    FROM quote_history
    WHERE nm_rede IS NOT NULL AND cd_produto <> 0
), used AS (
    SELECT * FROM priced WHERE price > 0
), basket AS (
    SELECT DISTINCT cd_produto FROM (
        SELECT cd_produto, row_number() OVER (PARTITION BY cd_categoria ORDER BY count(DISTINCT dt_referencia) DESC, cd_produto) AS place
        FROM used WHERE cd_categoria <> 0 GROUP BY cd_categoria, cd_produto
    ) WHERE place = 1
), lowest AS (
    SELECT nm_rede, cd_produto, dt_referencia, min(price) AS price
    FROM used JOIN basket USING (cd_produto) GROUP BY ALL
), days AS (
    SELECT CAST(unnest(generate_series((SELECT min(dt_referencia) FROM used), (SELECT max(dt_referencia) FROM used), INTERVAL 1 DAY)) AS DATE) AS day
), wanted AS (
    SELECT nm_rede, cd_produto, day FROM (SELECT DISTINCT nm_rede, cd_produto FROM lowest) CROSS JOIN days
)
SELECT w.nm_rede, w.day, count(*) AS n_products, CAST(sum(l.price) AS DECIMAL(18, 2)) AS cost
FROM wanted w ASOF JOIN lowest l
  ON w.nm_rede = l.nm_rede AND w.cd_produto = l.cd_produto AND w.day >= l.dt_referencia
WHERE w.day <= l.dt_referencia + 360
GROUP BY ALL
