"""Search, spelling and language operators against brute-force versions and held-out texts."""

import math
import random
import re
from collections import Counter

import pytest

from pricelake.llm import language_id, ranked_search, spelling_variants

SCHEMA = "doc_id long, text string, lang string, n long, word string, item_id long"


def frame(spark, texts, langs=None):
    """Documents with further columns whose names clash with those the operators use."""
    rows = [(i, text, lang, 7, "x", None) for i, (text, lang) in enumerate(zip(texts, langs or ["x"] * len(texts)))]
    return spark.createDataFrame(rows, SCHEMA)


# Spelling variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(9)
    words = {"".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(900)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "x" * 60, "x" * 61, "x" * 30 + "y" + "x" * 30, "y" + "x" * 60, "x" * 60 + "y", "alone-word"}
    return {word: draw.choice([2, 3, 5, 30, 60, 900, 9000]) for word in words}


def test_spelling_variants_match_brute_force(spark, counts):
    rows = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    forms = {word: form for word, form in best.items() if counts[form] >= 10 * counts[word]}
    assert len(rows) == len(counts) and len(forms) > 50
    for row in rows:
        root = row["word"]
        while root in forms:
            root = forms[root]
        form = forms.get(row["word"])
        assert tuple(row) == (row["word"], form, root, counts[row["word"]], len(near[row["word"]]), counts.get(form))


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straßen STRASSE straßen, over-sized", "oversized " * 3, "Ünicode ünicode ünicode ĀĀĀĀĀĀĀĀ", "z" * 90_000 + " " + "z" * 90_000]
    found = dict(spelling_variants.word_counts(frame(spark, texts)).collect())
    assert found == {"straßen": 2, "oversized": 3, "ünicode": 2, "z" * 90_000: 2}


def test_no_words_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


# Ranked search


def best_documents(texts, item_texts, most):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    held = [Counter(terms(text)) for text in texts]
    lengths = [sum(counter.values()) for counter in held]
    n_docs, n_terms = sum(map(bool, lengths)), sum(lengths)
    df = Counter(term for counter in held for term in counter)
    for item, text in item_texts:
        scores = []
        for doc_id, (counter, length) in enumerate(zip(held, lengths)):
            m = 50 + 50 * length * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counter[t] // (1000 * counter[t] + 20 * m)) for t in set(terms(text)) if t in counter)
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, doc_id, -score


def test_ranking_matches_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "42"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 80))) for _ in range(1500)]
    texts += [None, "", "?!", "W1; w1-W2", "w300 " * 5000, *["w7 w9 w390 same"] * 200]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(12)] + [(20, "same w390"), (21, None), (22, "unknown"), (23, "W300"), (24, "w0")]
    wanted = sorted(best_documents(texts, items, 50))
    documents = frame(spark, texts).repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*items, items[0]]], "item_id long, text string, doc_id long")
    assert sorted(map(tuple, ranked_search.ranked_documents(documents, asked).collect())) == wanted
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 40)
    assert sorted(map(tuple, ranked_search.ranked_documents(documents, asked).collect())) == wanted


def test_search_without_documents_or_items_is_empty(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    something = spark.createDataFrame([(1, 1, "a b")], nothing.schema)
    assert ranked_search.ranked_documents(nothing, something).collect() == []
    assert ranked_search.ranked_documents(something, nothing).collect() == []


# Languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["é", "eau", "oi", "que"]}


def test_languages_of_held_out_texts(spark):
    """Texts of three languages invented for the test; unlabelled rows are labelled too."""
    draw = random.Random(5)
    langs = [draw.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [" ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(2, 60))) for lang in langs]
    odd = [None, "", "123 — !", "é", "ka" * 50_000]
    documents = frame(spark, texts + odd, [lang if i % 7 else None for i, lang in enumerate(langs)] + [None] * len(odd))
    rows = {r["doc_id"]: r for r in language_id.languages(documents, language_id.train_on(documents)).collect()}
    assert len(rows) == len(texts) + len(odd)
    unseen = [i for i in range(300) if rows[i]["held_out"]]
    assert len(unseen) > 40 and all(rows[i]["lang_pred"] == langs[i] for i in unseen)
    assert [rows[300 + i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "cc", "aa"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_gradients_match_differences():
    import numpy as np

    network = language_id.ByteLabeller(3, hidden=4)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rows, language = language_id.as_rows([b"abc", b"ba", b"c\xc3\xa9aab"]), np.array([0, 1, 2])

    def loss():
        odds = network.probabilities(rows)
        return -(np.log(odds[np.arange(3), :, language]) * (rows > 0)).sum()

    tape = []
    error = network.probabilities(rows, tape)
    error[np.arange(3), :, language] -= 1
    grads = network.gradients(rows, tape, error * (rows > 0)[..., None])
    for name, place in (("read", (0, 97, 5)), ("read", (1, 98, 1)), ("keep", (0, 2, 9)), ("keep", (1, 1, 3)), ("out", (6, 1)), ("base", (2,))):
        weights = network.weights[name]
        was = weights[place]
        weights[place] = was + 1e-3
        up = loss()
        weights[place] = was - 1e-3
        down = loss()
        weights[place] = was
        assert grads[name][place] == pytest.approx((up - down) / 2e-3, rel=2e-2, abs=1e-3)


def test_without_labels_all_is_undetermined(spark):
    documents = frame(spark, ["some words"], [None])
    assert language_id.languages(documents, language_id.train_on(documents)).first()["lang_pred"] == "und"
