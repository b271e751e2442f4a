"""Declared schemas of every stored layer."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

DAILY_CSV_COLUMNS = (
    "data_pesquisa",
    "id_empresa",
    "rede",
    "endereco_completo",
    "codigo_categoria",
    "id_produto",
    "descricao",
    "preco_regular",
    "preco_atacado",
    "preco_atacado_qtd",
    "preco_promocao",
    "preco_fidelidade",
)

LEGACY_CSV_COLUMNS = (
    "data_pesquisa",
    "id_empresa",
    "rede",
    "bairro",
    "endereco_rua",
    "endereco_numero",
    "id_produto_classificacao",
    "id_produto",
    "produto",
    "qtd_embalagem",
    "unidade_sigla",
    "preco_encontrado",
)

PRODUCT_CSV_COLUMNS = (
    "codigo_produto",
    "descricao",
    "codigo_categoria",
    "nome_categoria",
    "unidade_venda",
    "situacao",
)

LANDING_COLUMNS = ("filename", "year", "month", "day")


def csv_schema(columns) -> T.StructType:
    """All-string schema of a raw CSV feed."""
    return T.StructType([T.StructField(c, _S, True) for c in columns])


def bronze_schema(columns) -> T.StructType:
    return T.StructType(
        csv_schema(columns).fields
        + [
            T.StructField("filename", _S, True),
            T.StructField("year", T.IntegerType(), True),
            T.StructField("month", T.IntegerType(), True),
            T.StructField("day", T.IntegerType(), True),
        ]
    )


QUOTE_KEY_COLUMNS = (
    "dt_referencia",
    "nm_origem",
    "cd_empresa",
    "nm_rede",
    "nm_bairro",
    "nm_endereco_logradouro",
    "nm_endereco_numero",
    "cd_categoria",
    "cd_produto",
    "nm_produto",
    "nm_marca",
    "nm_tipo",
    "nm_descricao_original",
)

QUOTE_PRICE_TYPES = (
    ("vl_preco_regular", "decimal(11,2)"),
    ("vl_preco_atacado", "decimal(10,2)"),
    ("vl_preco_atacado_quantidade", "decimal(10,0)"),
    ("vl_preco_promocao", "decimal(10,2)"),
    ("vl_preco_fidelidade", "decimal(10,2)"),
)

QUOTES = T.StructType(
    [
        T.StructField("dt_referencia", T.DateType()),
        T.StructField("nm_origem", _S),
        T.StructField("cd_empresa", T.IntegerType()),
        T.StructField("nm_rede", _S),
        T.StructField("nm_bairro", _S),
        T.StructField("nm_endereco_logradouro", _S),
        T.StructField("nm_endereco_numero", _S),
        T.StructField("cd_categoria", T.LongType()),
        T.StructField("cd_produto", T.LongType()),
        T.StructField("nm_produto", _S),
        T.StructField("nm_marca", _S),
        T.StructField("nm_tipo", _S),
        T.StructField("nm_descricao_original", _S),
        T.StructField("vl_preco_regular", T.DecimalType(11, 2)),
        T.StructField("vl_preco_atacado", T.DecimalType(10, 2)),
        T.StructField("vl_preco_atacado_quantidade", T.DecimalType(10, 0)),
        T.StructField("vl_preco_promocao", T.DecimalType(10, 2)),
        T.StructField("vl_preco_fidelidade", T.DecimalType(10, 2)),
    ]
)

QUOTE_COLUMNS = tuple(f.name for f in QUOTES.fields)

IMAGE_CACHE = T.StructType(
    [
        T.StructField("cd_produto", T.LongType()),
        T.StructField("nm_url_thumbnail", _S),
        T.StructField("nm_source_title", _S),
        T.StructField("nm_source_name", _S),
        T.StructField("nm_source_link", _S),
        T.StructField("dt_ultima_atualizacao", T.TimestampNTZType()),
    ]
)

IMAGE_CACHE_COLUMNS = tuple(f.name for f in IMAGE_CACHE.fields)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("cd_produto", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", _S),
    ]
)
