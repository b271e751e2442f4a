-- Daily rows with a defect and the first reason that applies.
WITH reasons AS (
  SELECT *, CASE
    WHEN data_pesquisa IS NULL THEN 'NULL_SURVEY_DATE'
    WHEN CASE WHEN regexp_full_match(data_pesquisa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_pesquisa AS DATE) END IS NULL OR data_pesquisa = '2023-07-03' THEN 'BAD_SURVEY_DATE'
    WHEN CASE WHEN regexp_full_match(regexp_replace(id_empresa, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(id_empresa, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL THEN 'BAD_STORE_ID'
    WHEN CASE WHEN regexp_full_match(regexp_replace(id_produto, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(id_produto, '^\s+|\s+$', '', 'g') AS BIGINT) END IS NULL THEN 'BAD_PRODUCT_ID'
    WHEN (preco_regular IS NOT NULL AND NOT regexp_full_match(regexp_replace(preco_regular, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) OR (preco_atacado IS NOT NULL AND NOT regexp_full_match(regexp_replace(preco_atacado, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) OR (preco_atacado_qtd IS NOT NULL AND NOT regexp_full_match(regexp_replace(preco_atacado_qtd, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) OR (preco_promocao IS NOT NULL AND NOT regexp_full_match(regexp_replace(preco_promocao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) OR (preco_fidelidade IS NOT NULL AND NOT regexp_full_match(regexp_replace(preco_fidelidade, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'BAD_PRICE'
  END AS reason
  FROM daily_quotes
)
SELECT * FROM reasons WHERE reason IS NOT NULL
