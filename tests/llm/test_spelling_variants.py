"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

from modelyard.llm.spelling_variants import spelling_variants, word_counts


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(count):
    out = {}
    for w, n in count.items():
        near = sorted((v for v in count if is_near(v, w)), key=lambda v: (-count[v], v))
        form = near[0] if near and count[near[0]] >= 2 * n else None
        out[w] = (form, n, len(near), form and count[form])
    for w in count:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_variants_match_all_pairs(spark):
    draw = random.Random(11)
    words = {"".join(draw.choices("abéÿ", k=draw.choice([5, 6, 7]))) for _ in range(250)}
    words |= {"ssssss", "sssssss", "ssssssss", "hello" * 20, "hello" * 20 + "x", "hello" * 19 + "hallo"}
    rows = [(w, draw.choice([3, 3, 4, 7, 9, 20, 50, 101])) for w in sorted(words)]
    got = spelling_variants(spark.createDataFrame([*rows, (None, 5)], "word string, n long")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == slow_variants(dict(rows))
    assert len(got) == len(rows)


def test_forms_lead_to_a_root_over_many_steps(spark):
    chain = ["aaaaaaa"[:i] + "bbbbbbb"[i:] for i in range(8)]
    rows = [(w, 3 * 2 ** i) for i, w in enumerate(chain)]
    got = {r["word"]: r["root"] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_words_of_odd_texts(spark):
    texts = ["Straße ÄRGER ärger", None, "", "ärger÷x x-Straße", "STRASSE straße " * 20_000, "ab ab ab\nlonely", "straße"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    lower = {i: i + 32 for i in range(65, 91)}
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    expected = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    assert dict(word_counts(docs).collect()) == expected
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
