-- Dates on which a store's smallest quoted address differs from the previous date's.
WITH ranked AS (
  SELECT cd_empresa, dt_referencia, nm_endereco_logradouro AS street, nm_endereco_numero AS number,
         row_number() OVER (
           PARTITION BY cd_empresa, dt_referencia
           ORDER BY nm_endereco_logradouro ASC NULLS LAST, nm_endereco_numero ASC NULLS LAST) AS rn
  FROM quote_history
  WHERE nm_origem = 'COTACOES' AND cd_empresa IS NOT NULL
),
per_day AS (SELECT cd_empresa, dt_referencia, street, number FROM ranked WHERE rn = 1),
paired AS (
  SELECT *, lag(dt_referencia) OVER w AS dt_anterior, lag(street) OVER w AS prev_street, lag(number) OVER w AS prev_number
  FROM per_day
  WINDOW w AS (PARTITION BY cd_empresa ORDER BY dt_referencia)
)
SELECT cd_empresa, dt_referencia, dt_anterior, prev_street AS logradouro_anterior, prev_number AS numero_anterior,
       street AS logradouro_novo, number AS numero_novo
FROM paired
WHERE dt_anterior IS NOT NULL AND (prev_street IS DISTINCT FROM street OR prev_number IS DISTINCT FROM number)
