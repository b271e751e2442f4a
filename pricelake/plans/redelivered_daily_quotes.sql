-- Raw (survey date, store, product) keys delivered more than once in the daily feed.
SELECT data_pesquisa, id_empresa, id_produto, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT filename) AS BIGINT) AS n_files, CAST(count(DISTINCT preco_regular) AS BIGINT) AS n_regular_prices,
       min(make_date(year, month, day)) AS first_file_date, max(make_date(year, month, day)) AS last_file_date
FROM daily_quotes
WHERE data_pesquisa IS NOT NULL AND id_empresa IS NOT NULL AND id_produto IS NOT NULL
GROUP BY data_pesquisa, id_empresa, id_produto
HAVING count(*) > 1
