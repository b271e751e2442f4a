-- Daily store, category and product codes as integers; bad categories become 0.
WITH stacked AS (
  SELECT DISTINCT 'id_empresa' AS column_name, id_empresa AS raw_value FROM daily_quotes
  UNION
  SELECT DISTINCT 'codigo_categoria', codigo_categoria FROM daily_quotes
  UNION
  SELECT DISTINCT 'id_produto', id_produto FROM daily_quotes
)
SELECT column_name, raw_value,
  CASE column_name
    WHEN 'id_empresa' THEN CAST(CASE WHEN regexp_full_match(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS INTEGER) END AS BIGINT)
    WHEN 'id_produto' THEN CASE WHEN regexp_full_match(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS BIGINT) END
    ELSE CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS INTEGER) END, 0) AS BIGINT)
  END AS value
FROM stacked
