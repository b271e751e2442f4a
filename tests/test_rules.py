"""Worked examples of the conform, pricing and publishing rules on hand-built rows.

All rows here are made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import conform, enrich, marts
from pricelake.sinks.partitions import replace_dates

D = Decimal
NI = "NÃO INFORMADO"


def daily_rows(spark, rows):
    """Bronze daily rows from (data_pesquisa, overrides) pairs."""
    schema = schemas.bronze_schema(schemas.DAILY_CSV_COLUMNS)
    base = dict.fromkeys(schema.fieldNames())
    base.update(filename="2024-01-02_cotacoes_diarias.csv", year=2024, month=1, day=2)
    out = []
    for values in rows:
        row = dict(base)
        row.update(values)
        out.append(tuple(row[c] for c in schema.fieldNames()))
    return spark.createDataFrame(out, schema)


ADDRESSES = [
    ("Rua São João, 120 - Água Verde - Curitiba/PR", "R. SAO JOAO", "120", "AGUA VERDE"),
    ("Avenida Brasil, S/N - Centro", "AV. BRASIL S/N", "", "CENTRO"),
    ("Rua 15 de Maio, 15 - Centro", "R. DE MAIO", "15", "CENTRO"),
    ("Rua Peruana, 7", "R. PER.NA", "7", NI),
    ("Rodovia BR-116, 900 - Sul", "BR-116", "900", "SUL"),
    (None, NI, "", NI),
]


def test_daily_addresses(spark):
    bronze = daily_rows(spark, [{"data_pesquisa": "2024-01-02", "endereco_completo": a} for a, *_ in ADDRESSES])
    got = {r["endereco_completo"]: (r["nm_endereco_logradouro"], r["nm_endereco_numero"], r["nm_bairro"]) for r in conform.daily_addresses(bronze).collect()}
    for address, street, number, district in ADDRESSES:
        assert got[address] == (street, number, district)


DESCRIPTIONS = [
    ("Feijão -Bom -1 kg", "FEIJAO", "BOM", "1 KG"),
    ("Feijão - Bom - 1 kg", "FEIJAO", " BOM", " 1 KG"),
    ("Couve-flor -1 un", "COUVE-FLOR", NI, "1 UN"),
    ("Sal", "SAL", NI, "SAL"),
    (None, NI, NI, NI),
]


def test_daily_descriptions(spark):
    bronze = daily_rows(spark, [{"data_pesquisa": "2024-01-02", "descricao": d} for d, *_ in DESCRIPTIONS])
    got = {r["descricao"]: (r["nm_produto"], r["nm_marca"], r["nm_tipo"]) for r in conform.daily_descriptions(bronze).collect()}
    for text, name, brand, pack in DESCRIPTIONS:
        assert got[text] == (name, brand, pack)


def test_encoding_repair_depends_on_date_and_content(spark):
    bronze = daily_rows(
        spark,
        [
            {"data_pesquisa": "2023-07-02", "rede": "PÃ£o"},
            {"data_pesquisa": "2023-07-04", "rede": "PÃ£o"},
            {"data_pesquisa": "2023-07-02", "rede": "Pão"},
            {"data_pesquisa": "2023-07-02", "rede": "漢字"},
            {"data_pesquisa": "2023-07-02", "rede": "ASCII only"},
        ],
    )
    got = {(r["before_fix"], r["raw_value"]): r["repaired"] for r in conform.encoding_repairs(bronze).collect()}
    assert got[(True, "PÃ£o")] == "Pão"
    assert got[(False, "PÃ£o")] == "PÃ£o"
    assert got[(True, "Pão")] == "Pão"
    assert got[(True, "漢字")] == "漢字"
    assert got[(True, "ASCII only")] == "ASCII only"


def test_chain_names_fold_accents_but_not_enye(spark):
    bronze = daily_rows(spark, [{"data_pesquisa": "2024-01-02", "rede": r} for r in ("Ipê", "IPE", "Açaí Ñandu", "Weißbrot ﬁm 𝒳é")])
    got = {r["rede"]: r["nm_rede"] for r in conform.chain_names(bronze).collect()}
    assert got["Ipê"] == got["IPE"] == "IPE"
    assert got["Açaí Ñandu"] == "ACAI ÑANDU"
    assert got["Weißbrot ﬁm 𝒳é"] == "WEIßBROT ﬁM 𝒳E"


def legacy_rows(spark, rows):
    schema = schemas.bronze_schema(schemas.LEGACY_CSV_COLUMNS)
    base = dict.fromkeys(schema.fieldNames())
    base.update(data_pesquisa="2022-10-01", filename="2023-07-17_base_completa.csv", year=2023, month=7, day=17)
    out = []
    for values in rows:
        row = dict(base)
        row.update(values)
        out.append(tuple(row[c] for c in schema.fieldNames()))
    return spark.createDataFrame(out, schema)


def test_legacy_packs_and_prices(spark):
    bronze = legacy_rows(
        spark,
        [
            {"produto": "Feijão", "qtd_embalagem": "1.0", "unidade_sigla": "kg", "preco_encontrado": " 7,49 "},
            {"produto": "Feijão", "qtd_embalagem": "1.05", "unidade_sigla": "kg", "preco_encontrado": "1.234,56"},
            {"produto": "Sal", "qtd_embalagem": None, "unidade_sigla": "kg", "preco_encontrado": "n/d"},
            {"produto": "Sal", "qtd_embalagem": "1.0", "unidade_sigla": "kg", "preco_encontrado": "-1"},
        ],
    )
    packs = {(r["qtd_embalagem"]): (r["nm_produto"], r["nm_descricao_original"], r["nm_tipo"]) for r in conform.legacy_descriptions(bronze).where("produto = 'Feijão'").collect()}
    assert packs["1.0"] == ("FEIJÃO", "Feijão -1.0 kg", "1 kg")
    assert packs["1.05"][2] == "15 kg"
    prices = {r["preco_encontrado"]: (r["vl_preco_regular"], r["kept"]) for r in conform.legacy_prices(bronze).collect()}
    assert prices[" 7,49 "] == (D("7.49"), True)
    assert prices["1.234,56"] == (D("0.00"), False)
    assert prices["n/d"] == (D("0.00"), False)
    assert prices["-1"] == (D("-1.00"), False)
    kept = conform.conform_legacy(bronze).collect()
    assert [r["vl_preco_regular"] for r in kept] == [D("7.49")]


def test_legacy_uses_only_the_newest_dump_and_good_dates(spark):
    bronze = legacy_rows(
        spark,
        [
            {"data_pesquisa": "2022-09-26", "preco_encontrado": "5,00"},
            {"data_pesquisa": "2022-09-27", "preco_encontrado": "5,00"},
            {"data_pesquisa": "2022-13-45", "preco_encontrado": "5,00"},
            {"data_pesquisa": "2022-10-05", "preco_encontrado": "5,00", "year": 2023, "month": 3, "day": 13},
        ],
    )
    dates = [r["dt_referencia"] for r in conform.conform_legacy(bronze).collect()]
    assert dates == [dt.date(2022, 9, 27)]


def test_repeated_daily_lines_collapse_to_independent_minima(spark):
    common = {"data_pesquisa": "2024-01-02", "id_empresa": "12", "id_produto": "789", "rede": "Rede", "descricao": "Sal -1 kg"}
    bronze = daily_rows(
        spark,
        [
            {**common, "preco_regular": "10", "preco_promocao": "8"},
            {**common, "preco_regular": "11", "preco_promocao": "0"},
            {**common, "data_pesquisa": "2023-07-03", "preco_regular": "1"},
            {**common, "data_pesquisa": None, "preco_regular": "1"},
        ],
    )
    rows = conform.conform_daily(bronze).collect()
    assert len(rows) == 1
    assert (rows[0]["vl_preco_regular"], rows[0]["vl_preco_promocao"]) == (D("10.00"), D("0.00"))
    assert rows[0]["vl_preco_atacado"] is None


def quotes(spark, rows):
    """Silver quotes from dicts; unspecified columns are NULL."""
    names = schemas.QUOTES.fieldNames()
    out = []
    for values in rows:
        row = dict.fromkeys(names)
        row.update(nm_origem="COTACOES", nm_marca="M", cd_categoria=1)
        row.update(values)
        out.append(tuple(row[c] for c in names))
    return spark.createDataFrame(out, schemas.QUOTES)


PRICE_RULES = [
    # regular, promo, loyalty, wholesale, qty -> kind, retail, label, wholesale price
    ("10", "0", "0", "0", "0", "REGULAR", "10", "MESMO DE VAREJO", "10"),
    ("10", "9", "7", "0", "0", "PROMOCAO", "9", "MESMO DE VAREJO", "9"),
    ("10", "0", "9", "8", "3", "FIDELIDADE", "9", "LEVANDO 3", "8"),
    ("10", "0", "0", "8", "0", "REGULAR", "10", "LEVANDO QUANTIDADE NÃO INFORMADA", "8"),
    ("10", "9", "0", "10", "3", "PROMOCAO", "9", "MESMO DE VAREJO", "10"),
    ("10", None, "0", "8", "3", "REGULAR", "10", "MESMO DE VAREJO", "8"),
    ("10", "0", "0", "8", None, "REGULAR", "10", "MESMO DE VAREJO", "8"),
]


def _dec(v):
    return None if v is None else D(v)


def test_price_rules(spark):
    rows = [
        {
            "cd_produto": i,
            "dt_referencia": dt.date(2024, 1, 2),
            "vl_preco_regular": _dec(r),
            "vl_preco_promocao": _dec(p),
            "vl_preco_fidelidade": _dec(lo),
            "vl_preco_atacado": _dec(w),
            "vl_preco_atacado_quantidade": _dec(q),
        }
        for i, (r, p, lo, w, q, *_) in enumerate(PRICE_RULES)
    ]
    got = {r["cd_produto"]: r for r in marts.price_labels(quotes(spark, rows)).collect()}
    for i, (*_, kind, retail, label, wholesale) in enumerate(PRICE_RULES):
        row = got[i]
        assert (row["nm_tipo_preco_varejo"], row["vl_preco_varejo"], row["nm_tipo_preco_atacado"], row["vl_preco_atacado"]) == (
            kind,
            D(retail),
            label,
            D(wholesale),
        )


def test_store_table_matches_chain_or_district(spark):
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = quotes(
        spark,
        [
            {"cd_empresa": 1, "nm_rede": "R", "nm_bairro": "X", "nm_endereco_logradouro": "A", "dt_referencia": day1},
            {"cd_empresa": 1, "nm_rede": "R", "nm_bairro": "X", "nm_endereco_logradouro": "B", "dt_referencia": day2},
            {"cd_empresa": 2, "nm_rede": "R", "nm_bairro": "Y", "nm_endereco_logradouro": "C", "dt_referencia": day1},
        ],
    )
    assert sorted(r["nm_endereco_logradouro"] for r in marts.store_dimension(rows).collect()) == ["A", "B", "C"]
    by_district = marts.store_dimension(rows, match_district=True).collect()
    assert sorted(r["nm_endereco_logradouro"] for r in by_district) == ["B", "C"]


def test_ties_and_null_chains(spark):
    day = dt.date(2025, 6, 1)
    rows = quotes(
        spark,
        [
            {"cd_empresa": 1, "nm_rede": "R", "nm_bairro": "X", "cd_produto": 5, "dt_referencia": day, "vl_preco_regular": D("3.00")},
            {"cd_empresa": 2, "nm_rede": "R", "nm_bairro": "X", "cd_produto": 5, "dt_referencia": day, "vl_preco_regular": D("2.00")},
            {"cd_empresa": 3, "nm_rede": None, "nm_bairro": "X", "cd_produto": 5, "dt_referencia": day, "vl_preco_regular": D("1.00")},
        ],
    )
    current = marts.current_prices(rows).collect()
    assert [(r["nm_rede"], r["vl_preco_varejo"]) for r in current] == [("R", D("2.00"))]
    assert marts.current_prices_with_ties(rows).count() == 2
    recent = {r["nm_rede"] for r in marts.recent_prices(rows, dt.date(2025, 12, 27)).collect()}
    assert recent == {"R", None}


def test_published_tables_do_not_depend_on_row_order(spark, medium):
    from pricelake.plans.gold import load_images, load_quotes

    history, images = load_quotes(spark, medium), load_images(spark, medium)
    shuffled = history.repartition(13).orderBy(F.rand(3))
    for build in (marts.current_prices, marts.store_dimension, lambda q: marts.product_dimension(q, images)):
        assert build(history).exceptAll(build(shuffled)).count() == 0


@pytest.mark.parametrize(
    "build, keys",
    [
        (lambda q, i: marts.current_prices(q), ["nm_rede", "nm_bairro", "cd_produto"]),
        (lambda q, i: marts.recent_prices(q, dt.date(2025, 12, 27)), ["cd_produto", "nm_rede", "nm_bairro"]),
        (lambda q, i: marts.product_dimension(q, i), ["cd_produto"]),
        (lambda q, i: marts.store_dimension(q), ["nm_rede", "nm_bairro", "nm_endereco_logradouro", "nm_endereco_numero"]),
    ],
)
def test_published_keys_are_unique(spark, odd, build, keys):
    from pricelake.plans.gold import load_images, load_quotes

    table = build(load_quotes(spark, odd), load_images(spark, odd))
    assert table.count() == table.select(*keys).distinct().count() > 0


def test_replacing_dates_empties_dates_without_rows_and_skips_empty_input(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/silver"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = quotes(spark, [{"dt_referencia": d, "cd_produto": i} for i, d in enumerate((d1, d2, d3))])
    assert replace_dates(first, path, [d1, d2, d3])
    again = quotes(spark, [{"dt_referencia": d1, "cd_produto": 10}])
    assert replace_dates(again, path, [d1, d2])
    stored = sorted((r["dt_referencia"], r["cd_produto"]) for r in spark.read.parquet(path).collect())
    assert stored == [(d1, 10), (d3, 2)]
    assert not replace_dates(again.limit(0), path, [d3])
    assert spark.read.parquet(path).count() == 2


def test_first_usable_image(spark):
    # Made-up search responses.
    bodies = [
        (1, 1, 200, '{"images": [{"thumbnailUrl": "", "title": "a"}, {"thumbnailUrl": "t2", "title": "Pão d\'ouro", "source": "s\'x", "link": "l"}]}'),
        (2, 1, 200, '{"images": []}'),
        (3, 1, 200, '{"searchParameters": {}}'),
        (4, 1, 200, '{"images": [{"thumbnailUrl": "t'),
        (0, 1, 200, '{"images": [{"thumbnailUrl": "t0"}]}'),
        (5, 1, 500, '{"images": [{"thumbnailUrl": "t5"}]}'),
        (6, 1, 200, '{"images": [{"thumbnailUrl": 5}, {"thumbnailUrl": {"a": 1}}, "text", {"thumbnailUrl": "t6", "title": "b"}]}'),
    ]
    responses = spark.createDataFrame(bodies, schemas.SEARCH_RESPONSES)
    rows = enrich.parse_responses(responses).collect()
    assert sorted((r["cd_produto"], r["nm_url_thumbnail"], r["nm_source_title"], r["nm_source_name"]) for r in rows) == [
        (1, "t2", "Pão douro", "sx"),
        (6, "t6", "b", None),
    ]


def test_lookup_retries_on_executors(spark):
    # A made-up search service: its answers to each query, by attempt.
    answers = {"PRODUTO A": [(503, None), (200, '{"images": [{"thumbnailUrl": "x"}]}')], "PRODUTO B": [(404, "no")]}

    def fetch(query, attempt):
        return answers[query][attempt - 1]

    candidates = spark.createDataFrame([(1, "PRODUTO A"), (2, "PRODUTO B")], "cd_produto bigint, query string")
    attempts = enrich.lookup_rows(candidates, fetch, retries=3, partitions=1, backoff_factor=0.0).collect()
    assert sorted((r["cd_produto"], r["attempt"], r["http_status"]) for r in attempts) == [(1, 1, 503), (1, 2, 200), (2, 1, 404)]


def test_outcomes_of_image_look_ups(spark):
    candidates = spark.createDataFrame([(i, f"p{i}") for i in range(1, 7)], "cd_produto bigint, query string")
    image = '{"images": [{"thumbnailUrl": "x"}]}'
    # Made-up responses; product 1 needs a second request, 2 has no image, 3 never recovers,
    # 4 is refused, 5 has no answer at all, and the answer to 6 comes after an unanswered request.
    responses = [(1, 1, 429, None), (1, 2, 200, image), (1, 2, 200, image), (2, 1, 200, "{}"), (4, 1, 403, image), (6, 2, 200, image)]
    responses += [(3, n, 500, None) for n in range(1, 5)] + [(3, 5, 200, image)]
    asked = enrich.with_captured_answers(candidates, spark.createDataFrame(responses, enrich.RESPONSE_SCHEMA))
    attempts = enrich.lookup_rows(asked, enrich.replay, backoff_factor=0.0, request="answers")
    assert sorted(map(tuple, enrich.lookup_outcomes(candidates, attempts).collect())) == [
        (1, "p1", 2, 200, "IMAGE", "x"),
        (2, "p2", 1, 200, "NO_IMAGE", None),
        (3, "p3", 4, 500, "FAILED", None),
        (4, "p4", 1, 403, "FAILED", None),
        (5, "p5", 4, None, "FAILED", None),
        (6, "p6", 2, 200, "IMAGE", "x"),
    ]


@pytest.mark.parametrize("name", ["conform_daily", "current_prices"])
def test_plan_shapes(spark, small, name):
    from pricelake.plans import gold, silver

    job = {"conform_daily": silver.conform_daily, "current_prices": gold.current_prices}[name]
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    # Lookups of cleaned texts are sent to the rows, which aren't shuffled for them.
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == (3 if name == "conform_daily" else 0)
    assert plan.count("Exchange hashpartitioning") == 1


def test_cluster_settings_scale_with_cores():
    from pricelake.session import cluster_settings

    assert cluster_settings(8)["spark.sql.shuffle.partitions"] == "2000"
    assert cluster_settings(4000)["spark.sql.shuffle.partitions"] == "12000"


def test_readers_only_see_committed_snapshots(spark):
    import os

    from pricelake.sinks.partitions import read_published, write_snapshot

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current_prices"
    first = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "cd_produto bigint, dt date")
    assert write_snapshot(first, root, ["dt"], snapshot="20250101T000000-a")
    assert write_snapshot(first.limit(0), root, ["dt"]) is None
    # A later folder without a commit marker, as a stopped publication would leave it.
    os.makedirs(f"{root}/snapshot=20991231T000000-b/dt=2025-01-02")
    assert [tuple(r) for r in read_published(spark, root).select("cd_produto").collect()] == [(1,)]
