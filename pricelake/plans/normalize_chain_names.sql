-- Raw daily chain names: repaired, upper-cased and accent-folded.
WITH d AS (
  SELECT DISTINCT data_pesquisa < '2023-07-03' AS before_fix, rede FROM daily_quotes WHERE data_pesquisa IS NOT NULL
)
SELECT before_fix, rede, translate(upper(CASE WHEN before_fix AND rede <> '' AND regexp_full_match(rede, '[\x{00}-\x{FF}]*') THEN coalesce(try(decode(from_hex(array_to_string(list_transform(string_split(rede, ''), lambda ch: printf('%02x', unicode(ch))), '')))), rede) ELSE rede END), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC') AS nm_rede
FROM d
