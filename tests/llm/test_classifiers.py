"""Toxicity and language models learn from made-up texts and hold on unseen ones."""

import random
import zlib

import numpy as np
import pyarrow as pa

from modelyard.llm import language_id, toxicity

PLAIN = "river stone window garden letter morning paper silver market yellow".split()


def sentence(draw, words, n=40):
    return " ".join(draw.choices(words, k=n))


def test_misspelled_abuse_is_found():
    draw = random.Random(1)
    texts, labels = [], []
    for i in range(300):
        bad = i % 3 == 0
        words = sentence(draw, PLAIN).split()
        if bad:
            words[draw.randrange(40)] = draw.choice(["blockhead", "nitwit", "numbskull"])
        texts.append(" ".join(words))
        labels.append(int(bad))
    model = toxicity.fit(texts, np.array(labels))
    unseen = [sentence(draw, PLAIN) for _ in range(50)] + [sentence(draw, PLAIN) + f" you {w}" for w in ("blokhead", "nitwitt", "NUMBSKULLS")]
    assert (model.logits(pa.array(unseen)) > 0).tolist() == [False] * 50 + [True] * 3


def test_scores_follow_the_share_of_labels_not_of_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_ROWS", 50)
    draw = random.Random(3)
    docs = spark.createDataFrame([(i, sentence(draw, PLAIN)) for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(2000)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model.logits(pa.array([""]))[0] < -1.5


def test_toxicity_odd_rows(spark):
    rows = [(i, sentence(random.Random(i), PLAIN) + (" nitwit" if i % 2 else ""), "x") for i in range(100)]
    rows += [(200, None, None), (201, "", None), (202, "!!", None), (203, "river stone " * 30_000, None), (203, "river", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(200, 1), (201, None), (999, 1)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, toxicity.train(docs, labels), keep=None).select("row.doc_id", "score").collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in got if r["doc_id"] < 100) == 100
    none = toxicity.train(docs, labels.limit(0))
    assert {round(r["score"], 2) for r in toxicity.toxicity_scores(docs, none).collect()} == {0.01}
    assert toxicity.toxicity_scores(docs.limit(0), none).count() == 0


def test_languages(spark):
    draw = random.Random(2)
    own = {"aa": "kala vene tuuli metsa jarvi".split(), "bb": "strasse licht wasser berg himmel".split(), "cc": "été forêt lumière château île".split()}
    rows = [(i, sentence(draw, own[x], 20), x, "s") for i, x in enumerate(list(own) * 40)]
    rows += [(500, None, "aa", None), (501, "12 !?", "aa", None), (502, "", None, None), (503, "Licht " * 40_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: r for r in language_id.detect_language(docs, language_id.train(docs), keep=None).select("row.doc_id", "lang_pred", "score").collect()}
    assert all(got[k]["lang_pred"] == x for k, _, x, _ in rows[:120])
    assert [got[k]["lang_pred"] for k in (500, 501, 502, 503)] == ["und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.train(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.detect_language(docs, None).collect()} == {"und"}


def test_costs_are_those_of_the_longest_known_context():
    data = np.frombuffer(b"abab", np.uint8)
    found, count = np.unique(language_id.sequences(data, np.array([0, 4])), return_counts=True)
    trees = language_id.ContextTrees.grow(np.zeros(len(found), np.int64), found, count, ["x"])
    # After "\n\na" only "b" was seen, once: its share is 1 of 2, the escape takes the other.
    seen = int.from_bytes(b"\n\nab", "big")
    new = int.from_bytes(b"\n\naa", "big")
    assert trees.bits(np.array([seen], np.uint32))[0, 0] == 1
    # Escapes from "\n\na" (1 of 2), "\na" (1 of 2) and "a" (1 of 3), then "a" itself (2 of 6).
    assert np.isclose(trees.bits(np.array([new], np.uint32))[0, 0], 1 + 1 + np.log2(3) + np.log2(3))


def test_long_texts_teach_and_repeated_keys_count(spark, monkeypatch):
    keys = [k for k in range(200) if zlib.crc32(str(k).encode()) % 5]
    long = [(k, ("you nitwit " if k % 2 else "river stone ") * 2_500, "x") for k in keys]
    docs = spark.createDataFrame(long, "doc_id long, text string, toxic string").select("doc_id", "text")
    labels = spark.createDataFrame([(k, k % 2) for k in keys], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    asked = spark.createDataFrame([(1, "you nitwit"), (2, "river stone"), (3, None)], "doc_id long, text string")
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.toxicity_scores(asked, model).collect()}
    assert scores[1] > 0.5 > scores[2]
    same = spark.createDataFrame([(keys[0], f"word {i} here", "en") for i in range(400)], "doc_id long, text string, lang string")
    seen = {}
    original = language_id.count_sequences
    monkeypatch.setattr(language_id, "count_sequences", lambda rows, *a: (seen.update(n=rows.count()), original(rows, *a))[1])
    language_id.train(same)
    assert seen["n"] == 400
