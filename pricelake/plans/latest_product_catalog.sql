-- Each product code's entry in its newest catalogue file; ties broken by the smallest texts.
WITH ranked AS (
  SELECT *, make_date(year, month, day) AS file_date, row_number() OVER (
    PARTITION BY codigo_produto
    ORDER BY make_date(year, month, day) DESC, descricao ASC NULLS LAST, codigo_categoria ASC NULLS LAST,
             nome_categoria ASC NULLS LAST, unidade_venda ASC NULLS LAST, situacao ASC NULLS LAST) AS rn
  FROM product_feed WHERE codigo_produto IS NOT NULL
)
SELECT codigo_produto, descricao, codigo_categoria, nome_categoria, unidade_venda, situacao, file_date
FROM ranked WHERE rn = 1
