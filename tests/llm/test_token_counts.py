"""Counts that follow edits equal a fresh count of the edited text."""

import os
import random

import pytest
from pyspark.sql import functions as F

from modelyard.llm import token_counts as T


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_random_edits_match_a_fresh_count(vocabulary):
    counter = T.Counter(T.read_ranks(vocabulary))
    draw = random.Random(5)
    parts = ["word", " ", "  ", "\n", " it's", "1234", "é", "日本", "!?", " x", "\t", "don't ", " ", "🙂", "supercalifragilistic"]
    for _ in range(60):
        text = "".join(draw.choices(parts, k=draw.choice([0, 1, 40, 900])))
        tree = counter.tree(text)
        for _ in range(12):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 1, 5, 700]))
            text = counter.edit(tree, text, start, end, "".join(draw.choices(parts, k=draw.choice([0, 1, 3, 200]))))
            assert (tree.characters, tree.tokens) == (len(text), len(counter.encoding.encode_ordinary(text)))


def test_small_edit_of_a_long_text_encodes_little(vocabulary):
    counter = T.Counter(T.read_ranks(vocabulary))
    text = "some ordinary words " * 20_000
    tree = counter.tree(text)
    counter.encoded = 0
    counter.edit(tree, text, 200_000, 200_003, "xyz")
    assert counter.encoded < 3 * T.PIECE


def test_odd_rows(spark, vocabulary):
    rows = [
        (1, "hello world", [(0, 5, "bye")], "a"),
        (2, None, [(3, 9, "new")], "b"),
        (3, "", None, None),
        (4, "same", [(99, -1, None)], "d"),
        (4, "same", [(99, -1, None)], "d"),
        (5, "x " * 50_000, [(None, None, "y")], "e"),
    ]
    # "tokens" and "leaves" clash with names used inside.
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>, leaves string")
    got = sorted(tuple(r)[:4] for r in T.counts_after_edits(docs, vocabulary).collect())
    counter = T.Counter(T.read_ranks(vocabulary))
    texts = [("hello world", "bye world"), ("", "new"), ("", ""), ("same", "same"), ("same", "same"), ("x " * 50_000, "y" + "x " * 50_000)]
    assert got == [(r[0], counter.count(a), counter.count(b), len(b)) for r, (a, b) in zip(rows, texts)]
    assert T.counts_after_edits(docs.filter(F.lit(False)), vocabulary).count() == 0
