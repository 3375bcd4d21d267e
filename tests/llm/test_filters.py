"""Language, quality, near copies and leaks on small made-up documents, odd rows among them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.llm import decontamination, language_id, quality, simhash
from ridewise.llm.components import components

LANGUAGES = {"xa": "kalo timo ranu besi".split(), "xb": "strick brund glompf schwar".split()}
COLUMNS = "doc_id long, text string, lang string, count long, value string, part string, found string"


def _text(words, n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Two invented languages, and rows that are null, empty, without letters, very long or repeated."""
    rows = [(i, _text(LANGUAGES[x], 30 + i, i), x) for i, x in enumerate(["xa", "xb"] * 10)]
    rows += [(100, None, "xa"), (101, "", None), (102, "12 !? 3", "xb"), (103, _text(LANGUAGES["xb"], 60_000, 5), None), rows[3], rows[3]]
    return spark.createDataFrame([(*r, 1, "v", "p", "f") for r in rows], COLUMNS)


def test_language(spark, documents):
    identify = language_id.classifier(spark, language_id.learn(documents))
    found = {r.doc_id: r for r in documents.withColumn("x", identify(F.col("text"))).select("doc_id", "lang", "x.*").collect()}
    assert all(found[i].lang_pred == found[i].lang and not found[i].rejected for i in range(20))
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"} and found[103].lang_pred == "xb"
    strange = spark.createDataFrame([(1, "жщюя " * 200)], "doc_id int, text string")
    assert strange.select(identify(F.col("text"))["rejected"]).first()[0]


def test_language_without_training_rows(spark, documents):
    identify = language_id.classifier(spark, language_id.learn(documents.limit(0)))
    assert {r[0] for r in documents.select(identify(F.col("text"))["lang_pred"]).collect()} == {"und"}
    assert language_id.keep_identified(spark, documents.limit(0), documents).columns == documents.columns


def test_training_rows_are_bounded_by_language(spark):
    rows = [(i, "text", "xa" if i % 10 else "xb") for i in range(5000)] + [(5001, None, "xa"), (5002, "text", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    every, some = (dict(language_id.training_rows(frame, most).groupBy("lang").count().collect()) for most in (10_000, 1000))
    assert set(every) == {"xa", "xb"} and sum(every.values()) == pytest.approx(4000, rel=0.1)
    assert some["xb"] == every["xb"] and some["xa"] == pytest.approx(1000, rel=0.15)


def test_kneser_ney_probabilities_sum_to_one(spark):
    models = language_id.learn(spark.createDataFrame([("aab aba abb baa", "x")], "text string, lang string"))
    context = [1, ord("a"), ord("b")]
    codes = np.array([context[0] << 48 | context[1] << 32 | context[2] << 16 | c for c in range(1 << 16)], np.uint64)
    known = [ord("a"), ord("b"), 2]
    p = np.exp(language_id.log_probabilities(models, codes))[:, 0]
    assert p[known].sum() == pytest.approx(1, abs=0.05) and p[known].min() > 100 * p[ord("q")]


def test_probabilities_with_a_large_alphabet(spark):
    draw = np.random.default_rng(3)
    letters = draw.integers(0x4E00, 0x9F00, (200_000, 2)).tolist()
    text = " ".join(chr(a) + chr(b) for a, b in letters) + " \U00020001\U0002a6d0"
    models = language_id.learn(spark.createDataFrame([(text, "x")], "text string, lang string"))
    codes = np.array([1 << 48 | 1 << 32 | letters[0][0] << 16 | c for c in range(1 << 16)], np.uint64)
    assert np.exp(language_id.log_probabilities(models, codes)).sum() == pytest.approx(1, abs=0.05)


def test_quality_ranks_unseen_texts(spark):
    good = [(i, _text(LANGUAGES["xa"], 40, i).capitalize() + ".", 1) for i in range(60)]
    bad = [(100 + i, _text(LANGUAGES["xa"], 40, i).replace(" ", " | ") + "$$", 0) for i in range(20)]
    table = spark.createDataFrame(good + bad + [(500, None, 1), (501, "", None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id % 4 <> 0")
    model = quality.learn(table, labels)
    score = {r[0]: r[1] for r in table.select("doc_id", quality.scorer(model)(F.col("text"))).collect()}
    assert all((score[i] >= quality.CUT_SCORE) == bool(q) for i, _, q in good + bad)
    assert all(0 <= x <= 1 for x in score.values()) and score[500] == score[501]
    assert set(quality.learn(table, labels.limit(0)).weights) == {0.0}


def _brute_components(ids, prints, radius):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in zip(ids, prints):
        for b, y in zip(ids, prints):
            if bin(x ^ y).count("1") <= radius:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in ids}


def test_near_links_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    seeds = [draw.getrandbits(64) for _ in range(20)] + [0]
    values = {s for s in seeds} | {s ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for s in seeds for _ in range(20)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "value long")
    expected = _brute_components(signed, [v & (1 << 64) - 1 for v in signed], 3)
    for rows in (simhash.SHARD_ROWS, 5):  # with 5, shards are dealt anew
        monkeypatch.setattr(simhash, "SHARD_ROWS", rows)
        found = {r.node: r.root for r in components(simhash.near_links(frame)).collect()}
        assert {v: found.get(v, v) for v in signed} == expected


def test_near_copies(spark, documents):
    groups = {r.doc_id: r for r in simhash.groups(documents).collect()}
    assert groups[100].component_id == groups[101].component_id == 100 and groups[100].fingerprint == "0" * 16
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.where("doc_id in (100, 101)").count() == 1
    assert simhash.groups(documents.limit(0)).count() == 0
    expected = spark.sql("select xxhash64('a b c')").first()[0]
    assert simhash.simhash(b"A b\t C") == expected  # one shingle: its hash is the fingerprint


def test_one_row_of_each_group_stays(spark):
    one, other = (_text(LANGUAGES[x], 40, 1) for x in LANGUAGES)
    rows = [(1, one), (2, other), (2, one), (3, other), (3, other), (None, one), (4, None), (4, None), (None, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each_group(frame).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, other), (4, None), (None, "alone")], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, None)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 61)}


def test_leaks(spark, documents):
    item = "which metal melts first when all of them are heated slowly. The answer is gallium"
    changed = item.replace("melts first", "first melts").replace("slowly", "up")
    other_answer = changed.replace("gallium", "copper")
    filler = _text(LANGUAGES["xa"], 50, 99)
    texts = {200: f"{filler} {item.upper()} {filler}", 201: f"{filler} {changed}. {filler}", 202: f"{filler} {other_answer} {filler}"}
    rows = documents.unionByName(spark.createDataFrame([(i, t, None, 1, "v", "p", "f") for i, t in texts.items()], COLUMNS))
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short"), (10, _text(LANGUAGES["xb"], 90, 77))], "item_id long, text string")
    kept = {r.doc_id for r in decontamination.keep_clean(rows, benchmark).collect()}
    assert kept == {r.doc_id for r in rows.collect()} - {200, 201}
    assert decontamination.keep_clean(rows, benchmark.limit(0)).count() == rows.count()


def test_leaks_of_one_sentence(spark, documents):
    words = [f"word{i}" for i in range(15)]
    changed = [*words[:4], "other", *words[5:10], "new", *words[11:]]
    filler = _text(LANGUAGES["xa"], 50, 98)
    apart = " ".join(f"{w} {_text(LANGUAGES['xa'], 1, i)}" for i, w in enumerate(words[:12]))
    texts = {300: f"{filler} {' '.join(changed)} {filler}", 301: f"{filler} {apart} {filler}"}
    rows = documents.unionByName(spark.createDataFrame([(i, t, None, 1, "v", "p", "f") for i, t in texts.items()], COLUMNS))
    benchmark = spark.createDataFrame([(7, " ".join(words) + "."), (8, "word0 word1 word2 word3 word99 word5")], "item_id long, text string")
    found = rows.select("doc_id", F.explode(decontamination.leaks(rows, benchmark)).alias("x")).select("doc_id", "x.item_id", "x.share").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(300, 7)] and found[0].share == pytest.approx(13 / 15)


def test_scattered_words_are_no_copy_and_short_items_are_exact_runs(spark):
    item = "Where is the old red bridge"
    texts = [
        "where are they now is what the man asked of his old and very tired friend in a red coat by the small bridge",
        f"Tell me. {item.upper()}?",
        "It is not so. No, said Ann",
        "So it is",
        "is it so",
        None,
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "It is!"), (3, "so it is"), (4, "..."), (5, "it, is")], "item_id long, text string")
    for items, expected in [(benchmark, {(1, 1), (2, 2), (2, 5), (3, 2), (3, 3), (3, 5)}), (benchmark.where("item_id = 3"), {(3, 3)})]:
        found = rows.select("doc_id", F.explode(decontamination.leaks(rows, items)).alias("x")).select("doc_id", "x.item_id").collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_latent_search_recalls_what_comparing_everything_finds(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(4000)]
    usual = [1 / (i + 5) for i in range(len(words))]
    items = [draw.choices(words, usual, k=draw.randrange(12, 70)) for _ in range(700)]
    texts = []
    for item in draw.sample(items, 150):
        changed = [draw.choice(words) if draw.random() < 0.15 else w for w in item]
        texts.append(draw.choices(words, usual, k=60) + changed + draw.choices(words, usual, k=60))
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {tuple(r) for r in rows.select("doc_id", F.explode(decontamination.leaks(rows, benchmark)).alias("x")).select("doc_id", "x.item_id").collect()}
    every = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if decontamination.held_share(decontamination.Item(j, item, []), text)}
    assert len(every) > 100 and len(found & every) >= 0.95 * len(every)


def test_common_length_equals_table():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_length(a, b) == table[-1, -1]
