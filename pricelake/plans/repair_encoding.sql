-- Raw daily texts and their repaired form: Latin-1 mojibake before 2023-07-03 decoded back as UTF-8.
WITH stacked AS (
  SELECT 'rede' AS column_name, data_pesquisa < '2023-07-03' AS before_fix, rede AS raw_value FROM daily_quotes WHERE data_pesquisa IS NOT NULL
  UNION ALL
  SELECT 'endereco_completo', data_pesquisa < '2023-07-03', endereco_completo FROM daily_quotes WHERE data_pesquisa IS NOT NULL
  UNION ALL
  SELECT 'descricao', data_pesquisa < '2023-07-03', descricao FROM daily_quotes WHERE data_pesquisa IS NOT NULL
),
distinct_values AS (
  SELECT DISTINCT column_name, before_fix, raw_value FROM stacked WHERE raw_value IS NOT NULL
)
SELECT column_name, before_fix, raw_value, CASE WHEN before_fix AND raw_value <> '' AND regexp_full_match(raw_value, '[\x{00}-\x{FF}]*') THEN coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(raw_value, ''), lambda ch: printf('%02x', unicode(ch))), '')))), raw_value) ELSE raw_value END AS repaired
FROM distinct_values
