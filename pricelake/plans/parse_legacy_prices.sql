-- Legacy decimal-comma prices: value (0 when unreadable) and whether the row is kept.
WITH d AS (SELECT DISTINCT preco_encontrado FROM legacy_dumps),
v AS (SELECT preco_encontrado, coalesce(CASE WHEN regexp_full_match(replace(trim(preco_encontrado), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(replace(trim(preco_encontrado), ',', '.') AS DECIMAL(11, 2)) END, CAST(0 AS DECIMAL(11, 2))) AS vl_preco_regular FROM d)
SELECT preco_encontrado, vl_preco_regular, vl_preco_regular > 0 AS kept FROM v
