"""Encoding, language model, fingerprints, pages, chats and licences on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewise.llm import bpe, chat, html_text, licenses, recurrent_lm, spot_signatures

# made-up texts with odd characters, control strings and runs
POOL = "aAbzZéÉßΣσς İ́  \x85\x1c\t\n'sSTtreveLL0123٣½こКж각𝒳😀‍.,!?<|>_-\"#​�"
ODD = [None, "", " \n", "x" * 5000, "<|endoftext|>a<|endoftext|>'s<|", "ΑΣ ΟΔΟΣ'S it's"]


def test_word_encoding_equals_the_tokenizers_library(spark):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice(POOL) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in frame.select("id", bpe.encoded(spark, F.col("text")).alias("x")).collect():
        ids = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.x.ids == ids and row.x.decoded == library.decode(ids, skip_special_tokens=False)


def test_ids_stay_with_their_rows_when_a_batch_is_encoded_in_parts(spark, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 200)
    texts = spark.range(500).select("id", F.when(F.col("id") % 7 != 0, F.concat(F.lit("number "), "id")).alias("text"))
    rows = texts.select("id", "text", bpe.encoded(spark, F.col("text")).alias("x")).collect()
    assert len(rows) == 500
    own = bpe.encoder(bpe.read_definition())
    assert all(r.x.ids == own.texts(r.text or "")[0].tolist() for r in rows)


def test_very_long_words_are_encoded_alike():
    draw = random.Random(7)
    own = bpe.WordEncoder(bpe.read_definition())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for letters, length in (("abcdefghijklmnopqrstuvwxyz", 5000), ("ab", 3000), ("e", 1001), ("thein", 400_000)):
        word = "".join(draw.choices(letters, k=length))
        assert own.texts(word)[0].tolist() == library.encode(word, add_special_tokens=False).ids


def test_language_model(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice("red green blue".split()) + " " + draw.choice("cat dog".split()) for _ in range(40))) for i in range(80)]
    rows += [(100, None), (101, "  "), (102, "unseen words only"), (103, "Red cat " * 20_000), rows[0]]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = recurrent_lm.learn(frame.where("doc_id < 60"))
    seen = Counter(w for i, t in rows if i < 60 for w in recurrent_lm.words_of((t or "").encode()))
    total, distinct = sum(seen.values()), len(seen)
    assert (model.tokens, model.distinct) == (total, distinct)
    found = recurrent_lm.scored(frame, model, counts).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        words = recurrent_lm.words_of((texts[row.doc_id] or "").encode())
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert row.base_score == pytest.approx(base) and row.n_tokens == len(words) and row.n_known == sum(w in seen for w in words)
    assert recurrent_lm.scored(frame.limit(0), model, counts).count() == 0
    untrained, none = recurrent_lm.learn(frame.limit(0))
    assert {r.n_known for r in recurrent_lm.scored(frame, untrained, none).collect()} == {0}


def test_network_slopes_and_learning():
    draw = np.random.default_rng(0)
    told = np.tile([0, 5, 9, 3], 3000) + (draw.random(12_000) < 0.05)
    network = recurrent_lm.GatedNetwork()
    before = network.log_likelihood([told[:400]])[0]
    for _ in range(40):
        network.train(told)
    assert network.log_likelihood([told[:400]])[0] > before / 4
    texts = [told[:7], told[7:8], told[8:300]]
    assert network.log_likelihood(texts) == pytest.approx([network.log_likelihood([t])[0] for t in texts], rel=1e-4)


def test_slopes_equal_finite_differences():
    draw = np.random.default_rng(2)
    told = draw.integers(0, recurrent_lm.CELLS, (5, 3))
    read = np.vstack([np.zeros((1, 3), int), told[:-1]])
    network, slopes = recurrent_lm.GatedNetwork(), []
    network._update = lambda slope, rate: slopes.append(slope)
    network._window(read, told, np.zeros((3, recurrent_lm.HIDDEN), np.float32), 0)

    def loss(weights: np.ndarray) -> float:
        return -recurrent_lm.GatedNetwork(weights).log_likelihood(list(told.T)).sum() / told.size

    for at in draw.choice(np.flatnonzero(np.abs(slopes[0]) > 1e-3), 60, replace=False):
        moved = np.zeros(len(network.weights), np.float32)
        moved[at] = 0.02
        assert slopes[0][at] == pytest.approx((loss(network.weights + moved) - loss(network.weights - moved)) / 0.04, rel=0.05, abs=2e-4)


def test_training_uses_its_memory_again():
    told = np.random.default_rng(3).integers(0, recurrent_lm.CELLS, 60_000)
    network = recurrent_lm.GatedNetwork()
    network.train(told)
    tracemalloc.start()
    network.train(told)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 3 << 20


def test_words_of_one_class_depend_on_the_words_before():
    words = recurrent_lm._own_cells([b"\n", *(b"w%d" % i for i in range(63)), b"cat", b"hat", b"sat", b"mat"])
    cat, hat, sat, mat = (words[w] for w in (b"cat", b"hat", b"sat", b"mat"))
    assert len(set(recurrent_lm._class_of(np.array([cat, hat, sat, mat])))) == 1
    draw = np.random.default_rng(1)
    told = np.array([[0, cat, sat], [0, hat, mat]])[draw.integers(0, 2, 4000)].ravel()
    network = recurrent_lm.GatedNetwork()
    for _ in range(40):
        network.train(told)
    right, swapped = network.log_likelihood([np.array([cat, sat, 0]), np.array([cat, mat, 0])])
    assert right > -1.5 and right > swapped + 2


def test_spot_signatures(spark):
    texts = ["The quick brown fox and the lazy old dog", "the QUICK, brown fox and the lazy old cat!", None, "", "zzz", "the " * 30_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("s", spot_signatures.signatures(F.col("text")))
    size = {r.id: len(r.s) for r in frame.collect()}
    assert size == {0: 2, 1: 2, 2: 0, 3: 0, 4: 1, 5: 1}  # "quick brown" and "lazy old"; a text without chains gives its words
    pairs = frame.alias("a").join(frame.alias("b"), F.col("a.id") <= F.col("b.id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.id", "b.id", spot_signatures.likeness(F.col("a.s"), F.col("b.s"))).collect()}
    assert near[0, 1] == 1 and near[2, 3] == 1 and near[0, 2] == 0 and near[0, 4] == 0


def test_near_documents_equal_brute_force(spark):
    draw = random.Random(4)
    base = [[f"the w{draw.randrange(60)} x{i}" for i in range(n)] for n in (1, 4, 9, 12, 40)]
    texts = [" ".join(draw.choice([part, part, part, part, part, "the new word"]) if draw.random() < 0.4 else part for part in b) for b in base for _ in range(25)]
    rows = [*enumerate([*texts, None, "", texts[0]]), (None, texts[-1]), (None, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    members, pairs = spot_signatures.near_documents(frame)
    members = members.collect()
    assert len(members) == len(rows)
    sets = {r.doc_id: frozenset(r.s) for r in frame.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect() if r.doc_id is not None}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    assert {r.doc_id: r.class_id for r in members if r.doc_id is not None} == {i: first[s] for i, s in sets.items()}
    expected = {(a, b) for s, a in first.items() for t, b in first.items() if a < b and s | t and len(s & t) >= 0.8 * len(s | t)}
    found = [(r.class_id, r.other_id) for r in pairs.collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20


PAGE = """<!DOCTYPE html><head><title>x</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<article><h1>A &amp; B</h1><div class="ad">Buy</div><p>one <b>t</b>wo<br>three<script>var a="</p>";</script>
<div id="comments"><p>first!</p></div><aside>more</aside><form>name</form></article><footer>&copy;</footer>"""


def test_pages(spark):
    plain = "<body><div>Site of Ann</div><div>{}</div><div>All rights reserved</div>"
    rows = [(1, "http://a.example/x", PAGE), (2, "http://b.example/n/1", plain.format("A day at sea")), (3, "http://b.example/n/2", plain.format("A day at home"))]
    rows += [(4, None, None), (5, "not a url", ""), (6, "http://c.example/", "<p>Unclosed <i>text"), rows[0]]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == {1: "A & B one two three", 2: "A day at sea", 3: "A day at home", 4: "", 5: "", 6: "Unclosed text"}
    assert html_text.main_texts(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    assert html_text.shared_lines(["a b"] * 2, ["b", "a b", "a b"]) == {0, 1}
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(12))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        found = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == lengths[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_nearest_page_tells_furniture_from_text(spark, monkeypatch):
    page = "<body><div>Site of Ann</div><div><p>{0} begins</p><p>A line they share</p><p>{0} ends</p><p>Write to Ann</p></div><div>All rights reserved</div>"
    cards = "<article>Read this as well</article><article><p>{0} begins</p><p>A line they share</p></article>"
    rows = [(i, f"http://a.example/n/{i}", page.format(f"Text {i}")) for i in range(24)]
    rows += [(100 + i, f"http://b.example/n/{i}", cards.format(f"Text {i}")) for i in range(24)]
    rows += [(200, "http://a.example/n/3?again", rows[3][2]), (201, "http://c.example/n", page.format("One")), (202, "http://c.example/n", page.format("One")), (203, "http://d.example/n/4", None)]
    expected = {i: f"Text {i} begins A line they share Text {i} ends" for i in range(24)} | {100 + i: f"Text {i} begins A line they share" for i in range(24)}
    expected |= dict.fromkeys([201, 202], "Site of Ann One begins A line they share One ends Write to Ann All rights reserved") | {200: expected[3], 203: ""}
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("of the input")).withColumn("range", F.lit(1))
    for partitions, pages in [(1, 1000), (7, 1000), (5, 16)]:
        monkeypatch.setattr(html_text, "RANGE_PAGES", pages)
        assert {r.page_id: r.text for r in html_text.main_texts(frame.repartition(partitions)).collect()} == expected


def test_odd_markup_takes_linear_time():
    start = time.process_time()
    for page in ["<a " * 200_000, "<p x=\"" * 100_000, "<p " + "a" * 500_000 + ">x", "<p " + "a" * 500_000, "<i>" * 100_000 + "</b></i>" * 100_000, "</script " * 100_000, "<script></script" * 50_000, "<!x" * 200_000]:
        html_text.page_lines(page)
    assert time.process_time() - start < 20
    assert html_text.page_lines("<p title=it's>one<p hidden>two</p><p title='>'>three")[0] == ["one", "three"]


def test_titles_in_an_article_are_no_furniture():
    kept = ['<h2 id="related-work">{}</h2>', '<h2 id="search">{}</h2>', '<section id="search-methods">{}</section>', '<section id="social-impact"><p>{}</p></section>']
    kept += ['<div class="section" id="comments">{}</div>', '<p class="notice-period">{}</p>', '<div id="menu-prices">{}</div>']
    apart = ['<div class="wide ad">{}</div>', "<div id=comments>{}</div>", '<section class="related-posts">{}</section>', '<div role="navigation">{}</div>']
    page = "<article>" + "".join(x.format(f"text{i}") for i, x in enumerate(kept + apart)) + "</article>"
    assert html_text.page_lines(page)[0] == [f"text{i}" for i in range(len(kept))]


def test_chats_can_be_read_back(spark):
    # made-up turns that hold control strings
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_body|>", "", "é\n😀 ", "plain"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["system", "user", "assistant", "assistant", "user"], odd))]
    rows += [(2, None, None, None), (3, 0, "assistant", "a"), (3, 0, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    own = chat.ChatFormat(chat.read_definition())
    for row in chat.formatted(frame).collect():
        ids, mask = np.array(row.ids), np.array(row["mask"])
        turns = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert own.read(ids) == turns
        assert own.learnt(ids, mask) == "".join(t for r, t in turns if r == "assistant")
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_licences(spark):
    texts = [
        "x " * 9 + "Released under the MIT license",
        "Licensed under CC BY-NC 4.0.",
        "Licensed, since May, under the GNU Lesser General Public License",
        "mit license mit LICENSE",
        None,
        "license " * 5000,
    ]
    frame = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    found = {r.doc_id: r for r in licenses.scan(frame, licenses.scanner(frame)).collect()}
    assert [found[i].labels for i in range(6)] == ["mit", "cc-by-nc", "gpl,lgpl", "mit", "", ""]
    assert (found[0].first_word, found[3].n_base, found[3].last_word, found[4].n_words, found[4].first_word) == (12, 2, 2, 0, None)
    assert found[1].n_base == 0 and found[1].score == 1


def test_notices_side_by_side(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    texts = [
        f"Docs are licensed under CC BY 4.0. {bsd}",
        f"{bsd}: none. Licensed under the GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0. Docs: licensed under CC BY-SA 4.0",
        "This work is licensed under the GNU Lesser General Public License, version 3",
        f"{bsd}. " * 3000 + "Licensed under CC BY-NC 4.0",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: set(r.labels.split(",")) for r in licenses.scan(frame, licenses.scanner(frame)).collect()}
    assert {"bsd", "cc-by"} <= found[0]
    assert [found[i] for i in range(1, 5)] == [{"bsd", "gpl", "lgpl"}, {"cc-by-nc", "cc-by-sa"}, {"gpl", "lgpl"}, {"bsd", "cc-by-nc"}]


def test_notices_equal_brute_force(spark):
    words = "a b c d e f".split()
    draw = random.Random(4)
    texts = [" ".join(draw.choice(words + ["z"] * 3) for _ in range(draw.randrange(25))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scanner = licenses.scanner(frame, [("t", "a b c d e f")], {}, containment=0.8)
    for row in licenses.scan(frame, scanner).collect():
        told = texts[row.doc_id].split()
        most = max((len(set(told[i : i + 9]) & set(words)) for i in range(len(told))), default=0)
        assert (row.labels == "t") == (most >= 5)
