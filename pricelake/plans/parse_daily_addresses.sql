-- Raw daily addresses split into street, house number and district.
WITH d AS (
  SELECT DISTINCT data_pesquisa < '2023-07-03' AS before_fix, endereco_completo FROM daily_quotes WHERE data_pesquisa IS NOT NULL
),
fixed AS (
  SELECT *, CASE WHEN before_fix AND endereco_completo <> '' AND regexp_full_match(endereco_completo, '[\x{00}-\x{FF}]*') THEN coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(endereco_completo, ''), lambda ch: printf('%02x', unicode(ch))), '')))), endereco_completo) ELSE endereco_completo END AS fixed_address FROM d
),
addr AS (
  SELECT *, string_split(translate(replace(upper(fixed_address), ' - CURITIBA/PR', ''), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC'), ' - ') AS parts
  FROM fixed
),
line AS (
  SELECT *,
    trim(replace(replace(replace(replace(coalesce(parts[1], 'NÃO INFORMADO'),
      'RUA', 'R.'), 'AVENIDA', 'AV.'), 'RODOVIA', ''), ', ,', ', ')) AS street_line,
    coalesce(parts[2], 'NÃO INFORMADO') AS district
  FROM addr
),
token AS (
  SELECT *, string_split(regexp_replace(street_line, '[^0-9\s]', '', 'g'), ' ')[-1] AS tok
  FROM line
),
split_address AS (
  SELECT *,
    trim(regexp_replace(replace(CASE WHEN tok = '' THEN street_line ELSE replace(street_line, tok, '') END, ',', ''),
      '\s+', ' ', 'g')) AS street,
    trim(regexp_replace(tok, '\s+', ' ', 'g')) AS house_number
  FROM token
)
SELECT before_fix, endereco_completo, street AS nm_endereco_logradouro, house_number AS nm_endereco_numero,
       district AS nm_bairro
FROM split_address
