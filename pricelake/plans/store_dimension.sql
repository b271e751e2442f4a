-- Addresses quoted on a date that is some store's last-seen date within the same chain.
WITH last_seen AS (
  SELECT cd_empresa, nm_rede, nm_bairro, MAX(dt_referencia) AS d
  FROM quote_history
  GROUP BY cd_empresa, nm_rede, nm_bairro
)
SELECT nm_rede, nm_bairro, nm_endereco_logradouro, nm_endereco_numero,
       MAX(dt_referencia) AS dt_ultima_atualizacao
FROM quote_history q
WHERE q.nm_rede IS NOT NULL AND q.nm_bairro IS NOT NULL
  AND EXISTS (SELECT 1 FROM last_seen l WHERE l.nm_rede = q.nm_rede AND l.d = q.dt_referencia)
GROUP BY nm_rede, nm_bairro, nm_endereco_logradouro, nm_endereco_numero
