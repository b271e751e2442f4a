-- Raw daily descriptions split at ' -' into name, brand and pack.
WITH d AS (
  SELECT DISTINCT data_pesquisa < '2023-07-03' AS before_fix, descricao FROM daily_quotes WHERE data_pesquisa IS NOT NULL
),
fixed_d AS (
  SELECT *, CASE WHEN before_fix AND descricao <> '' AND regexp_full_match(descricao, '[\x{00}-\x{FF}]*') THEN coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(descricao, ''), lambda ch: printf('%02x', unicode(ch))), '')))), descricao) ELSE descricao END AS fixed_description FROM d
),
described AS (
  SELECT *, translate(upper(fixed_description), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC') AS description FROM fixed_d
),
pieces AS (
  SELECT *, string_split(description, ' -') AS segs FROM described
),
split_description AS (
  SELECT *,
    coalesce(segs[1], 'NÃO INFORMADO') AS product,
    coalesce(CASE WHEN len(segs) >= 3 THEN segs[2] END, 'NÃO INFORMADO') AS brand,
    coalesce(segs[-1], 'NÃO INFORMADO') AS pack
  FROM pieces
)
SELECT before_fix, descricao, description AS nm_descricao_original, product AS nm_produto, brand AS nm_marca,
       pack AS nm_tipo
FROM split_description
