-- Products quoted since 2025-01-01 without a cached image, with the phrase to search for.
WITH ranked AS (
  SELECT cd_produto, nm_descricao_original, row_number() OVER (
    PARTITION BY cd_produto ORDER BY dt_referencia DESC, nm_descricao_original ASC NULLS LAST) AS rn
  FROM quote_history
  WHERE dt_referencia >= DATE '2025-01-01' AND cd_produto IS NOT NULL
)
SELECT cd_produto,
       'PRODUTO ' || replace(replace(nm_descricao_original, '-( + ) BARATO ', ''), '-', '') AS query
FROM ranked
WHERE rn = 1
  AND cd_produto NOT IN (SELECT cd_produto FROM image_cache WHERE cd_produto IS NOT NULL)
