"""Licence notices: phrase places against a plain search, notices against made-up files."""

import random
import re

import pytest

from modelyard.llm.licences import PHRASES, Notice, licence_notices


def slow_phrases(text):
    low = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    at, labels = [], []
    for label, phrase in PHRASES.items():
        want = phrase.split()
        spots = [i for i in range(len(words)) if words[i:i + len(want)] == want]
        at += spots
        labels += [label] * bool(spots)
    return len(words), sorted(at), labels


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(2)
    words = ["cc", "by", "CC-BY", "General", "public", "license,", "all", "rights", "reserved.", "É", "x\x00y", "{4}"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 30, 300]))) for _ in range(80)]
    texts += [None, "", "cc by " * 50_000, "ALL RIGHTS RESERVED", "ALL RIGHTS RESERVED"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["row"]["doc_id"]: r for r in licence_notices(docs).collect()}
    for i, t in enumerate(texts):
        assert (got[i]["n_words"], got[i]["phrase_at"], got[i]["phrase_labels"]) == slow_phrases(t)
        assert 0 <= got[i]["score"] <= 1
    assert licence_notices(docs.limit(0)).count() == 0


FILES = {
    "Some code.\n\nReleased under the MIT license.": {"mit"},
    "Licensed under the Apache License, Version 2.0. And more words follow here": {"apache-2.0"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "licensed under the gnu general public license (the GPL), version 2 or later": {"gpl-2.0"},
    "photo by me, under CC BY-NC 4.0": {"cc-by-nc-4.0"},
    "// Permission is hereby granted, free of charge, to any person who obtains a copy of this software and its associated "
    "documentation files, to deal in the Software without restriction": {"mit"},
    "the license of the mit version, a public apache": set(),
    "Apache helicopters need a license. Version 2 flies.": set(),
    "mit dem Hund, mit der Katze": set(),
    "": set(),
}


def test_notices_are_found_in_place(spark):
    docs = spark.createDataFrame([(t + pad, len(pad)) for t in FILES for pad in ("", " filler words" * 3_000)], "text string, pad int")
    for r in licence_notices(docs, keep=None).collect():
        text = r["row"]["text"]
        expected = next(v for t, v in sorted(FILES.items(), key=lambda f: -len(f[0])) if text.startswith(t))
        assert set(r["notice_labels"]) == expected, text[:80]
        assert (r["score"] > 0) == bool(expected or r["phrase_at"])


def test_own_notices(spark):
    docs = spark.createDataFrame([("for internal use at Example Works only",), ("for use",)], "text string")
    mine = Notice("internal", "For internal use at Example Works only", ("internal use", "only"))
    assert [r["notice_labels"] for r in licence_notices(docs, [mine], keep=None).collect()] == [["internal"], []]
    with pytest.raises(ValueError, match="key phrase"):
        Notice("odd", "some words", ("other words",))
