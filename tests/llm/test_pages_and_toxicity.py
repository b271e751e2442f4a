"""Page operators by round trips and worked examples; toxicity by held-out accuracy."""

import hashlib
import random
import time

import numpy as np

from pricelake.llm import html_text, toxicity, warc

PAGES = [
    (1, "http://a.test/1", "x" * 1500), (2, "http://a.test/2", "x" * 1500), (3, None, "x" * 1500), (4, "http://a.test/4", "é" * 10), (5, "http://a.test/5", "é" * 10),
    (6, "http://a.test/6", None), (7, "http://a.test/7", "a\r\n\r\nb WARC/1.1\r\n"), (None, "http://a.test/8", "x" * 1500), (7, "http://a.test/7", "a\r\n\r\nb WARC/1.1\r\n"),
]


def test_warc_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    manifest = warc.write_archive(pages, folder, file_bytes=300, range_bytes=2000)
    assert manifest.count() > 3
    rows = warc.read_archive(spark, folder).collect()
    expected = []
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        again = page_id in (1, 2)
        expected.append((page_id, url, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 3 if again else None, None if again else data))
    found = [(*row[:6], None if row["payload"] is None else bytes(row["payload"])) for row in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_archives_are_deterministic(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    digests = []
    for name, parts in (("a", 1), ("b", 5)):
        warc.write_archive(pages.repartition(parts), str(tmp_path / name), range_bytes=2000)
        digests.append({p.name: hashlib.sha256(p.read_bytes()).hexdigest() for p in (tmp_path / name).glob("*.warc.gz")})
    assert digests[0] == digests[1]


PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body><header><a href="/">Home</a> Site</header>
<div class="cookie-notice">We use cookies to measure how visitors use our pages, and to remember your choice.</div>
<article><h1>Head &amp; shoulders</h1><p>First   paragraph with <a href="/x">a link</a> and &eacute;nough words to read.<br>It goes on.
<p>Short.<script>var x = "</p>";</script><aside>More stories that you may like to read as well today</aside></article>
<section id="comments"><p>I read all of this with great interest and would like to thank the author for it.</p></section>
<form>Your mail <input></form><footer>&copy; Site"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>only <b"), (1, "u", PAGE)]
    got = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Head & shoulders\n\nFirst paragraph with a link and énough words to read. It goes on.\n\nShort."
    assert sorted((r["page_id"], r["n_chars"]) for r in got)[:2] == [(1, len(text))] * 2
    assert {r["page_id"]: r["text"] for r in got}[1] == text
    assert {r["page_id"]: r["text"] for r in got}[2] == ""


def test_elements_without_an_end_tag_hide_no_text():
    assert html_text.main_text("<head><title>T</title><body><article><p>Main text") == "Main text"
    for name in ("button", "select", "svg"):
        page = f"<article><p>First paragraph of the text.<{name}>Share<p>Second paragraph of the text.</article><{name}>Other</{name}>"
        assert "Second paragraph of the text." in html_text.main_text(page)
        assert "Other" not in html_text.main_text(page)


def test_linked_headings_and_lines_of_an_article_are_kept():
    words = "Several words of the article stand here. " * 4
    page = f"""<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul><article><h1><a href="/p">Linked headline</a></h1><p>{words}
    <p><a href="/s">Read the source</a><p>{words}<ul><li><a href="/1">One more story</a><li><a href="/2">Another story</a></ul></article>"""
    assert html_text.main_text(page).split("\n\n") == ["Linked headline", words.strip(), "Read the source", words.strip()]
    dated = f'<nav><a href="/">Home</a></nav><article><h2><a href="/p">Linked headline</a></h2><div>5 May</div><p>{words}</article>'
    assert html_text.main_text(dated).startswith("Linked headline")


def test_names_of_containers_do_not_hide_an_article():
    body = "<h1>The heading</h1><p>" + "Some words of the article. " * 9 + "<p>Its last paragraph is short."
    text = "The heading\n\n" + ("Some words of the article. " * 9).strip() + "\n\nIts last paragraph is short."
    menu = '<nav><a href="/">Home</a></nav><div class="menu"><a href="/n">News</a> <a href="/m">More</a></div>'
    comments = '<div id="comments"><p>' + "I would like to thank the author. " * 30 + "</div>"
    for page in (
        f'<article class="post-12 category-social hentry">{body}</article>', f'<div id="content" class="has-sidebar">{body}</div>', f'<main class="page search">{body}</main>',
        f"<form action=/>{menu}<div>{body}</div></form>", f"<div>{body}</div>", f'<div class="widget-area">{body}</div>',
    ):
        assert html_text.main_text(menu + page + comments) == text, page
    assert html_text.main_text(f'<article>{body}</article><article class="comment"><p>{"Well said by the author. " * 40}</article>') == text
    assert html_text.main_text('<div class="ad">Buy more of these things today</div><article><p>Short.</article>') == "Short."


def test_links_inside_an_article_are_kept():
    words = "Several words of the article stand here. " * 4
    links = '<ul><li><a href="/1">First source</a><li><a href="/2">Second one</a><li><a href="/3">The third</a></ul>'
    assert html_text.main_text(f"<article><p>{words}{links}<p>{words}</article>").split("\n\n") == [words.strip(), "First source", "Second one", "The third", words.strip()]
    assert html_text.main_text(f'<article><p>{words}<p><a href="/s">Read the source</a></article>').split("\n\n") == [words.strip(), "Read the source"]


def test_damaged_pages_take_linear_time():
    for piece in ("<a b", "<div>", '<p "', "<!x", "<article><b"):
        began = time.process_time()
        html_text.main_text(piece * (1_000_000 // len(piece)))
        assert time.process_time() - began < 8, piece


def test_network_gradients():
    draw = np.random.default_rng(0)
    network = toxicity.WindowNetwork(hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, real = draw.normal(size=(4, 6, toxicity.INPUTS)), np.ones((4, 6), dtype=bool)
    tape = []
    network.forward(x, real, tape)
    for name, grad in network.gradients(tape, np.ones(4)).items():
        at = tuple(0 for _ in grad.shape)
        value = network.weights[name][at]
        ends = []
        for step in (1e-2, -1e-2):
            network.weights[name][at] = value + step
            ends.append(network.forward(x, real).sum())
        network.weights[name][at] = value
        assert abs((ends[0] - ends[1]) / 2e-2 - grad[at]) < 2e-2


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    plain = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    # Insults made up for the test; most share only their beginning.
    insults = ["zorkface", "zorkhead", "wuzzle", "zorknose"]

    def text(toxic):
        words = draw.choices(plain, k=draw.randint(5, 300))
        for _ in range(4 if toxic else 0):
            words[draw.randrange(len(words))] = draw.choice(insults)
        return " ".join(words)

    labels = [i % 3 == 0 for i in range(600)]
    docs = [(i, text(toxic)) for i, toxic in enumerate(labels)] + [(600, None), (601, ""), (602, " ".join(plain[:90]))]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(t)) for i, t in enumerate(labels)] + [(600, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents, toxicity.train_on(documents, marks)).collect()
    held_out = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert len(rows) == 603 and len(held_out) > 60
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in held_out]) > 0.95
    assert not any(r["predicted"] for r in rows if r["doc_id"] >= 600)


def test_characters_of_unseen_words_count():
    draw = random.Random(4)
    plain = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(2000)]
    insults = ["zorkul", "wuzzle", "grumpf", "skriv"]  # made up for the test

    def text(*more):
        words = draw.choices(plain, k=60) + list(more)
        draw.shuffle(words)
        return " ".join(words)

    toxic = [i % 3 == 0 for i in range(900)]
    model = toxicity.train([text(*draw.choices(insults, k=3)) if t else text() for t in toxic], [int(t) for t in toxic])

    def share(texts):
        return np.mean([score >= 0.5 for score in model.scores(texts, model.inputs())])

    for shape in ("{}bamo", "voll{}", "ab{}en"):
        assert share([text(*(shape.format(word) for word in draw.sample(insults, 2))) for _ in range(100)]) > 0.9, shape
    assert share([text("".join(draw.choices("klmnopqrstuvwxyz", k=8))) for _ in range(300)]) <= 0.02


def test_scripts_without_spaces_are_read_in_pairs_of_characters():
    assert toxicity.words_of("Ein Wort 日本語です。 ok") == ["ein", "wort", "日本", "本語", "語で", "です", "す", "。", "ok"]
    assert toxicity.words_of("字") == ["字"]


def test_toxicity_without_labels():
    assert toxicity.train(["a", "b"], [0, 0]).scores(["a", None], toxicity.WordInputs({}, ())) == [0.0, 0.0]
