-- Legacy street lines: upper-cased, street types abbreviated, accents folded.
WITH d AS (SELECT DISTINCT endereco_rua, endereco_numero FROM legacy_dumps)
SELECT endereco_rua, endereco_numero,
  translate(replace(replace(replace(upper(endereco_rua), 'RUA', 'R.'), 'AVENIDA', 'AV.'), 'ROD. ', ''), 'ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC')
    AS nm_endereco_logradouro,
  endereco_numero AS nm_endereco_numero
FROM d
