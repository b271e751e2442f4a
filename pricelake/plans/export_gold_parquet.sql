-- Rows of each of the four exported tables.
SELECT 'current_prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY nm_rede, nm_bairro, cd_produto
    ORDER BY dt_referencia DESC, p_retail ASC NULLS LAST, p_wholesale ASC NULLS LAST,
             p_kind ASC NULLS LAST, p_label ASC NULLS LAST) AS rn
  FROM priced
  WHERE nm_rede IS NOT NULL AND nm_bairro IS NOT NULL AND cd_produto IS NOT NULL
)
SELECT nm_rede, nm_bairro, cd_produto, dt_referencia AS dt_ultima_atualizacao,
       p_kind AS nm_tipo_preco_varejo, p_retail AS vl_preco_varejo,
       p_label AS nm_tipo_preco_atacado, p_wholesale AS vl_preco_atacado
FROM ranked WHERE rn = 1
) current_prices_rows
UNION ALL
SELECT 'recent_prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cd_produto, nm_rede, nm_bairro
    ORDER BY dt_referencia DESC, p_retail ASC NULLS LAST, p_wholesale ASC NULLS LAST,
             p_kind ASC NULLS LAST, p_label ASC NULLS LAST) AS rn
  FROM priced
  WHERE dt_referencia >= DATE '2025-12-27' - INTERVAL 360 DAY
)
SELECT cd_produto, dt_referencia, nm_rede, nm_bairro,
       p_kind AS nm_tipo_preco_varejo, p_retail AS vl_preco_varejo,
       p_label AS nm_tipo_preco_atacado, p_wholesale AS vl_preco_atacado
FROM ranked WHERE rn = 1
) recent_prices_rows
UNION ALL
SELECT 'product_dimension' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
) product_dimension_rows
UNION ALL
SELECT 'store_dimension' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH last_seen AS (
  SELECT cd_empresa, nm_rede, nm_bairro, MAX(dt_referencia) AS d
  FROM quote_history
  GROUP BY cd_empresa, nm_rede, nm_bairro
)
SELECT nm_rede, nm_bairro, nm_endereco_logradouro, nm_endereco_numero,
       MAX(dt_referencia) AS dt_ultima_atualizacao
FROM quote_history q
WHERE q.nm_rede IS NOT NULL AND q.nm_bairro IS NOT NULL
  AND EXISTS (SELECT 1 FROM last_seen l WHERE l.nm_rede = q.nm_rede AND l.d = q.dt_referencia)
GROUP BY nm_rede, nm_bairro, nm_endereco_logradouro, nm_endereco_numero
) store_dimension_rows
