"""Benchmark windows found through the index against a direct search, on made-up texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from modelyard.llm import decontamination as D
from modelyard.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(2)
    text = draw.integers(0, 4, 700)
    text[-1] = 0
    text = np.concatenate((text, text[300:]))
    patterns = draw.integers(1, 6, (200, 5))
    lengths = draw.integers(1, 6, 200)
    index = FMIndex(text)
    low, high = index.search(patterns, lengths)
    for pattern, n, a, b in zip(patterns, lengths, low, high):
        expected = [i for i in range(len(text) - n + 1) if (text[i:i + n] == pattern[:n]).all()]
        assert sorted(index.locate(np.arange(a, max(a, b)))) == expected


def test_hits_match_direct_search(spark):
    draw = random.Random(4)
    common = ["the", "of", "a", "Été", "x9", "and", "日本"]
    items = [(i, " ".join(draw.choices(common, k=draw.choice([2, 5, 13, 14, 30])))) for i in range(12)]
    items += [(12, None), (13, "!?"), (14, items[0][1]), (None, "quite another one")]
    docs = []
    for i in range(60):
        parts = [draw.choice([" ".join(draw.choices(common + ["other", "words"], k=30)), items[draw.randrange(12)][1].upper()]) for _ in range(draw.choice([1, 4, 40]))]
        docs.append((i, draw.choice([" ", ", "]).join(parts), "x"))
    docs += [(100, None, None), (101, "", None), (102, "..", None), (103, "quite, another ONE", None), (104, "no such thing " * 30_000, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = D.benchmark_hits(frame, bench, keep=None, cut=True)
    got = {r["row"]["doc_id"]: r for r in out.collect()}
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(None if item is None else str(item))
    for key, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        r = got[key]
        assert (r["n_words"], r["n_hit"], set(r["items"])) == (len(w), len(hit), found - {None}), key
        kept = list(text or "")
        for a, b in r["spans"]:
            kept[a:b] = [""] * (b - a)
        assert r["rest"] == (text if text is None else "".join(kept)) and len(words(r["rest"])) <= len(w) - len(hit) + len(r["spans"])
    assert D.benchmark_hits(frame.limit(0), bench).count() == 0
    assert {r["n_hit"] for r in D.benchmark_hits(frame, bench.limit(0)).collect()} == {0}


def test_parts_of_a_large_benchmark_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    bench = spark.createDataFrame([("a", "two three"), ("b", "three four"), ("c", "six")], "item_id string, text string")
    monkeypatch.setattr(D, "ITEMS_AT_ONCE", 1)
    r = D.benchmark_hits(docs, bench).first()
    assert (r["n_hit"], r["items"], [tuple(s) for s in r["spans"]]) == (4, ["a", "b", "c"], [(4, 18), (24, 27)])
