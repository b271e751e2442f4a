-- One row per product: newest description group, its lowest price that day, and its image.
WITH priced AS (
  SELECT
    q.*,
    CASE WHEN vl_preco_promocao > 0 THEN 'PROMOCAO'
         WHEN vl_preco_fidelidade > 0 THEN 'FIDELIDADE'
         ELSE 'REGULAR' END AS p_kind,
    CAST(CASE WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
              WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
              ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS p_retail,
    CASE WHEN vl_preco_atacado > 0
              AND vl_preco_atacado NOT IN (vl_preco_regular, vl_preco_promocao, vl_preco_fidelidade)
              AND vl_preco_atacado_quantidade > 0
           THEN 'LEVANDO ' || CAST(vl_preco_atacado_quantidade AS VARCHAR)
         WHEN vl_preco_atacado > 0
              AND vl_preco_atacado NOT IN (vl_preco_regular, vl_preco_promocao, vl_preco_fidelidade)
              AND vl_preco_atacado_quantidade = 0
           THEN 'LEVANDO QUANTIDADE NÃO INFORMADA'
         ELSE 'MESMO DE VAREJO' END AS p_label,
    CAST(CASE WHEN vl_preco_atacado > 0 THEN vl_preco_atacado
              WHEN vl_preco_promocao > 0 THEN vl_preco_promocao
              WHEN vl_preco_fidelidade > 0 THEN vl_preco_fidelidade
              ELSE vl_preco_regular END AS DECIMAL(11, 2)) AS p_wholesale
  FROM quote_history q
),
per_day AS (
  SELECT cd_produto, nm_produto, nm_tipo, nm_marca, nm_descricao_original, dt_referencia,
         MIN(p_wholesale) AS low
  FROM priced
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cd_produto
    ORDER BY dt_referencia DESC, low ASC NULLS LAST, nm_descricao_original ASC NULLS LAST,
             nm_produto ASC NULLS LAST, nm_tipo ASC NULLS LAST, nm_marca ASC NULLS LAST) AS rn
  FROM per_day
)
SELECT r.cd_produto, r.nm_produto, r.nm_tipo, r.nm_marca, r.nm_descricao_original,
       r.dt_referencia AS dt_ultima_atualizacao, r.low AS vl_ultimo_preco_mais_baixo,
       i.nm_url_thumbnail, i.nm_source_name, i.nm_source_link
FROM ranked r
LEFT JOIN image_cache i ON r.cd_produto = i.cd_produto
WHERE r.rn = 1
