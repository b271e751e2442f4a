-- Rows of the newest legacy dump that conforming drops, with the reason.
WITH newest AS (SELECT max(make_date(year, month, day)) AS d FROM legacy_dumps),
dump AS (SELECT l.* FROM legacy_dumps l JOIN newest n ON make_date(l.year, l.month, l.day) = n.d),
reasons AS (
  SELECT *, CASE
    WHEN CASE WHEN regexp_full_match(data_pesquisa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_pesquisa AS DATE) END IS NULL OR data_pesquisa <= '2022-09-26' THEN 'BAD_SURVEY_DATE'
    WHEN NOT (coalesce(CASE WHEN regexp_full_match(replace(trim(preco_encontrado), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(replace(trim(preco_encontrado), ',', '.') AS DECIMAL(11, 2)) END, CAST(0 AS DECIMAL(11, 2))) > 0) THEN 'BAD_PRICE'
  END AS reason
  FROM dump
)
SELECT * FROM reasons WHERE reason IS NOT NULL
