"""Fingerprints and groups against direct definitions, on made-up texts."""

import random
import re

import numpy as np
import xxhash

from modelyard.llm import near_duplicates as N
from modelyard.llm.components import connected_components


def slow_fingerprint(text):
    low = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, distance, keys):
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(keys):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= distance and label[a] != label[keys[j]]:
                    label[a] = label[keys[j]] = min(label[a], label[keys[j]])
                    changed = True
    return label


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["É", "Ünder", "A", " "]
    rows = []
    for g in range(25):
        base = draw.choices(words, k=draw.choice([3, 60, 400]))
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            if draw.random() < 0.7:
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 3, draw.choice([" ", "\n"]).join(copy), "x"))
    rows += [(1, None, None), (2, "", None), (4, " \t\n", "y"), (5, "One", "z"), (7, "long " * 60_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r[0]: (r[1] & (1 << 64) - 1, r[2]) for r in N.near_duplicate_groups(docs).collect()}
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    keys = [r[0] for r in rows]
    assert [got[k][0] for k in keys] == prints
    assert {k: v[1] for k, v in got.items()} == groups_of(prints, 4, keys)
    kept = {r["doc_id"] for r in N.keep_one_of_each(docs).collect()}
    assert kept == {k for k, v in got.items() if v[1] == k}
    assert N.near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_join_all_within_distance():
    draw = np.random.default_rng(1)
    centre = draw.integers(0, 1 << 63, 3, dtype=np.uint64)
    values = np.unique(centre[draw.integers(0, 3, 300)] ^ (np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64)))
    left, right = N.links_of_sorted(np.zeros(len(values), np.int64), values.view(np.int64), 2)
    assert len(left) <= len(values) - 3 and (np.bitwise_count((left ^ right).view(np.uint64)) <= 2).all()
    label = {int(v): int(v) for v in values.view(np.int64)}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in zip(left.tolist(), right.tolist()):
        label[root(a)] = root(b)
    assert len({root(x) for x in label}) == 3


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 201)}, 400: 400, 500: 400}
