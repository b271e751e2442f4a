"""Document operators against brute-force versions, on small rows that hold odd cases."""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from pricelake.llm import bpe_counts, decontamination, exact_dedup, near_dedup, packing, queries, secret_scan, sharding

SCHEMA = "doc_id long, text string, group_id long, shard int, size string"
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


def frame(spark, texts, ids=None):
    """Documents with further columns whose names clash with those the operators use."""
    rows = [(i, text, 7, None, "x") for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["alpha", "Beta", "gamma,", "delta.", "é", "straße", "zeta", "eta!", "42", "iota"]
    base = [" ".join(draw.choices(words, k=n)) for n in (40, 60, 3, 1, 900, 120)]
    near = []
    for text in base * 4:
        changed = text.split(" ")
        changed[draw.randrange(len(changed))] = draw.choice(["omega", "psi"])
        near.append(" ".join(changed))
    return [None, "", "  \n", "a b", "ab", "a\tb ", *base, *near, *base, "x" * 70_000, "x" * 69_999 + "y", "x" * 70_000]


def test_exact_duplicates_match_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(frame(spark, texts)).collect()}
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    for i, body in enumerate(bodies):
        group = [j for j, other in enumerate(bodies) if other == body]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(got[i]) == (i, keep, len(group), keep == i, hashlib.sha256(body.encode()).hexdigest())


def linked(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return sets, root


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, texts, words, percent):
    sets, root = linked(texts, words, percent)
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(frame(spark, texts), words, percent).collect()}
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_in_tiles(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 1500)
    root = linked(texts, 3, 85)[1]
    got = near_dedup.near_duplicates(frame(spark, texts), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))


def test_rows_without_or_with_repeated_ids(spark):
    docs = frame(spark, ["same text here", "same text here", "same text here", "other"], [5, 5, None, None])
    assert exact_dedup.exact_duplicates(docs).count() == 4
    rows = near_dedup.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True)]


def test_shards_are_balanced_and_gapless(spark, texts):
    many = [f"{i} {text}" for i in range(60) for text in texts if text is None or len(text) < 5000]
    rows = sharding.shard_documents(frame(spark, many), shards=4).collect()
    assert all(r["size"] == len(many[r["doc_id"]].encode()) + 1 and r["text_crc32"] == zlib.crc32(many[r["doc_id"]].encode()) for r in rows)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_growing_by_a_shard_moves_few_slots(spark, tmp_path):
    slot_bytes = {slot: 100 + slot % 7 for slot in range(900)}
    before = sharding.balance_slots(slot_bytes, 8)
    after = sharding.balance_slots(slot_bytes, 9, before)
    assert sum(before[s] != after[s] for s in slot_bytes) < 130
    sharding.save_slot_map(spark, after, str(tmp_path), 2)
    assert sharding.load_slot_map(spark, str(tmp_path), 2) == after


def test_the_stored_slot_map_is_edited_again_and_again(spark, tmp_path):
    documents, path, slot_map = frame(spark, ["some text"] * 60), str(tmp_path / "map"), None
    for version, shards in enumerate((3, 4, 5), start=1):
        rows = sharding.shard_documents(documents, shards=shards, slots=256, map_path=path, previous=slot_map).collect()
        slot_map = sharding.load_slot_map(spark, path, version)
        assert sharding.newest_version(spark, path) == version
        assert sorted(slot_map) == list(range(256)) and set(slot_map.values()) == set(range(shards))
        assert all(slot_map[r["virtual_slot"]] == r["shard"] for r in rows) and len(rows) == 60


# Credentials made up for this test.
SECRETS = [
    None, "", "nothing to see", "é password=abcdefgh1 and TOKEN: 'zz99zz99zz' end", "token=secret: abcdefgh", "key AKIAABCDEFGHIJKL, AKIAB",
    "deadbeef" * 4 + " " + "0" * 31, 'api_key = "' + "a1" * 20 + '" api_key=short', "x Zk3vQ9bT7pLw2XcR8mNf5HjD1sGy4uEa x", "internationalisierungsbeauftragter",
]


def test_secret_spans_match_regular_expressions(spark):
    found = secret_scan.find_secrets(frame(spark, SECRETS)).collect()
    for row in found:
        spans = []
        for kind, (_, pattern, group, least) in enumerate(secret_scan.PATTERNS):
            spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, SECRETS[row["doc_id"]] or "") if len(m[group]) >= least]
        assert [(s["start"], s["kind"], s["stop"]) for s in row["base"]] == sorted(spans)


def test_secrets_are_counted_by_their_own_kind(spark, tmp_path):
    # Credentials made up for this test.
    texts = [None, "token=abcdefgh1 " + "deadbeef" * 4, "0" * 32 + " " + "1" * 32 + " AKIAABCDEFGHIJKL", "password=abcdefgh1"]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secrets(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"]) for r in rows} == {0: (0, 0, 0), 1: (1, 0, 1), 2: (0, 1, 2), 3: (1, 0, 0)}


def test_markov_models_tell_random_strings_from_identifiers(spark):
    syllables = ["in", "ter", "na", "tio", "nal", "ver", "ein", "ung", "get", "_user", "_name"]
    ordinary = [("".join(random.Random(i).choices(syllables, k=8)), False) for i in range(300)]
    samples = spark.createDataFrame(ordinary, "body string, secret boolean").unionByName(secret_scan.random_samples(spark))
    ratio = secret_scan.train_ratio(samples)

    def score(body):
        return sum(ratio[ord(a) * secret_scan.CODES + ord(b)] for a, b in zip(body, body[1:]))

    assert score("Zk3vQ9bT7pLw2XcR8mNf5HjD1sGy4uEa") > 0 > score("get_user_name_international")


@pytest.mark.parametrize("copies, length", [(1, 40), (300, 40), (1, 24)])
def test_unannounced_secrets_are_found_however_often_they_occur(spark, copies, length):
    # Random strings made up for this test.
    draw = random.Random(8)
    planted = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=length)) for _ in range(20)]
    plain = ["the configuration of internationalisierungsbeauftragter", "call get_user_name_from_session_cache now", "-" * 60, "see docs/general/user-options-2024", None]
    texts = [f"we use {secret} here" for secret in planted for _ in range(copies)] + plain
    rows = secret_scan.find_secrets(frame(spark, texts)).collect()
    found = {s["body"] for r in rows for s in r["added"]}
    assert len(found & set(planted)) >= 19
    assert found <= set(planted)


def test_contained_items(spark):
    words = [f"w{i}" for i in range(3000)]
    item = " ".join(words[100:140])
    partly = " ".join(words[100:136] + ["no"] * 4)
    hardly = " ".join(words[100:120])
    docs = frame(spark, [" ".join(words), item.upper(), partly, hardly, None, ""])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item), (None, item)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, benchmark).collect()}
    assert got == {(d, i) for d in (0, 1, 2) for i in (1, 4)}


TRICKY = [None, "", " ", "a  b\n\n c", "it's <|endoftext|> x<|endoftext|>", "ÀÉ ça 12345 ½ ²", "  x y", "é 日本語 🙂🙂", "!!!... ---", "ab" * 3000, "The cat,\nthe hat. ", "<|ENDOFTEXT|> <|endOfText|>.", "İ, İ"]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in bpe_counts.token_counts(frame(spark, TRICKY), path).collect():
        text = TRICKY[row["doc_id"]] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row) == (row["doc_id"], len(text.encode()), count, count > 512)


def test_packed_pieces_hold_all_tokens(spark, texts):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library, all_texts = Tokenizer.from_file(path), TRICKY + texts
    rows = packing.pack_documents(frame(spark, all_texts).repartition(20), path, capacity=256).collect()
    expected = {}
    for i, text in enumerate(all_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), 256):
            part = ids[at : at + 256]
            expected[i, at // 256] = (at, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    sequences = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 256
    assert sum(sorted(sequences.values())[:2]) > 256  # no two sequences could have been one


def test_texts_stored_by_length_are_packed_together(spark):
    draw = random.Random(6)
    long, short = [draw.randint(140, 180) for _ in range(600)], [draw.randint(20, 110) for _ in range(1200)]
    parts = [frame(spark, ["the " * n for n in lengths], range(at, at + len(lengths))).coalesce(2) for at, lengths in ((0, long), (600, short))]
    rows = packing.pack_documents(parts[0].union(parts[1]), os.path.join(VOCABULARIES, "word_bpe_49k.json"), capacity=256, spare=8).collect()
    assert len(rows) == 1800
    assert len({r["sequence_id"] for r in rows}) < 1.03 * sum(r["length"] for r in rows) / 256


def test_empty_tables(spark):
    none = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), sharding.shard_documents(none), decontamination.contained_items(none, benchmark),
        secret_scan.find_secrets(none), bpe_counts.token_counts(none, os.path.join(VOCABULARIES, "byte_bpe_50k.json")),
        packing.pack_documents(none, os.path.join(VOCABULARIES, "word_bpe_49k.json")),
    ):
        assert result.count() == 0
