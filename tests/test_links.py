"""Linking legacy product codes to barcodes, on hand-checked products made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

from pricelake.operators import links
from tests.test_rules import quotes

# Name, pack and price of a legacy code, and of barcodes; ``True`` marks its successor.
PRODUCTS = {
    101: (("FEIJÃO PRETO", "1 kg", "7.00"), [("FEIJAO PRETO", "1 KG", "7.20", True), ("FEIJAO PRETO", "1 KG", "12.00", False), ("FEIJAO PRETO", "2 KG", "7.00", False)]),
    102: (("FEIJÃO CARIOCA", "1 kg", "8.00"), [("FEIJAO CARIOCA TIPO 1", "1 KG", "8.00", False), ("FEIJAO CARIOCA NOVO", "1 KG", "8.40", True)]),
    103: (("CAFÉ TORRADO E MOIDO", "500 g", "15.00"), [("CAFE TORRADO MOIDO", "500 G", "16.00", True), ("CAFE SOLUVEL", "500 G", "15.00", False)]),
    104: (("ARROZ BRANCO", "5 kg", "20.00"), [("ARROZ BRANCO", "5 KG", "26.00", False)]),
    105: (("LEITE INTEGRAL", "1 L", "4.00"), [("LEITE INTEGRAL", "1 L", "4.10", True)]),
    106: (("LEITE INTEGRAL", "1 L", "4.50"), [("LEITE INTEGRAL", "1 L", "4.90", True)]),
    107: (("SAL", None, "2.00"), [("SAL", "1 KG", "2.00", False)]),
    0: (("MEL", "1 kg", "9.00"), [("MEL", "1 KG", "9.00", False)]),
}


def test_hand_checked_products_are_linked(spark):
    rows, wanted = [], {}
    for code, ((name, pack, price), barcodes) in PRODUCTS.items():
        old = {"nm_origem": "BASE COMPLETA", "cd_produto": code, "nm_produto": name, "nm_tipo": pack, "vl_preco_regular": D(price)}
        rows += [old | {"dt_referencia": dt.date(2023, 7, day)} for day in (1, 1, 17)]
        rows.append(old | {"dt_referencia": dt.date(2023, 7, 3), "vl_preco_regular": D(700)})  # a keying slip
        for n, (name, pack, price, successor) in enumerate(barcodes):
            barcode = 789_000_000 + 10 * code + n
            new = {"cd_produto": barcode, "nm_produto": name, "nm_tipo": pack, "vl_preco_regular": D(price)}
            rows += [new | {"dt_referencia": dt.date(2023, 8, 1)}, new | {"dt_referencia": dt.date(2025, 8, 1), "vl_preco_regular": D(price) * 3}, new | {"dt_referencia": dt.date(2023, 8, 2)}]
            if successor:
                wanted[code] = barcode
    found = {r["cd_produto_legado"]: r["cd_produto"] for r in links.legacy_product_links(quotes(spark, rows)).collect()}
    assert found == wanted


def test_links_equal_going_through_all_pairs_in_order(spark):
    draw = random.Random(8)
    pairs = {(draw.randrange(60), draw.randrange(60)): (draw.choice([0.6, 0.75, 1.0]), draw.randrange(20) / 100) for _ in range(700)}
    old_taken, new_taken, wanted = set(), set(), set()
    for (old, new), (similarity, gap) in sorted(pairs.items(), key=lambda p: (-p[1][0], p[1][1], p[0])):
        if old not in old_taken and new not in new_taken:
            old_taken.add(old)
            new_taken.add(new)
            wanted.add((old, new))
    rows = [(*codes, *score) for codes, score in pairs.items()]
    frame = spark.createDataFrame(rows, "cd_produto_legado long, cd_produto long, name_similarity double, price_gap double")
    assert {(r[0], r[1]) for r in links._one_to_one(frame).collect()} == wanted


def test_similar_names_match_brute_force(spark):
    draw = random.Random(2)
    words = ["DE", "DE", "EM", "PO", "ARROZ", "LEITE", "CAFE", "NOVO", "TIPO", "SAL"]
    left, right = ({" ".join(draw.choices(words, k=draw.randint(1, 5))) for _ in range(60)} for _ in range(2))
    share = lambda a, b: len(set(a.split()) & set(b.split())) / len(set(a.split()) | set(b.split()))
    got = links.similar_names(*[spark.createDataFrame([(n,) for n in names], "name string") for names in (left, right)], 0.6)
    assert {(r[0], r[1]) for r in got.collect()} == {(a, b) for a in left for b in right if share(a, b) >= 0.6}


def test_quotes_of_one_feed_have_no_links(spark):
    assert links.legacy_product_links(quotes(spark, [{"cd_produto": 5, "nm_produto": "SAL", "nm_tipo": "1 KG", "dt_referencia": dt.date(2024, 1, 1)}])).collect() == []
