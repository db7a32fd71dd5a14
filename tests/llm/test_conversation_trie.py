"""The trie of shared beginnings against one built from whole rebuilt conversations. All turns
are made up for the test."""

import hashlib
import random
import zlib

import numpy as np

from modelyard.llm.conversation_trie import prefix_trie
from modelyard.llm.running_products import powers, running_products

TURNS = "conv_id long, turn long, role string, text string, parent string"


def slow_trie(rows, heads):
    own = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v, key=lambda t: t[:2])] for c, v in own.items()}
    rebuilt = {c: (own.get(heads[c][0], [])[:heads[c][1]] + v[heads[c][1]:]) if c in heads else v for c, v in own.items()}
    members = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, convs in members.items():
        below = {n: m for n, m in members.items() if n[:len(node)] == node}
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(m) - 1) * len(n[-1][1].encode()) for n, m in below.items() if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()
        )
    return out


def made_up(draw, n):
    rows = []
    for c in range(n):
        size = draw.choice([1, 2, 3, 5, 9, 12])
        numbers = draw.sample(range(20), size)
        rows += [(c, t, draw.choice(["user", None]), draw.choice(["yes", "no", "é", "", None]), "x") for t in numbers]
    rows += [(-7, t, "user", "yes", None) for t in range(4)]
    rows += [(n + 1, None, "user", "first", None), (n + 1, 0, "user", "yes", None)]
    rows += [(n + 2, t, "a", "long " * (50_000 if t == 1 else 1), None) for t in range(3)]
    rows += [(n + 3, 1, "user", "yes", None)] * 3 + [(None, 1, "user", "lost", None)]
    return rows


def found(spark, rows, heads):
    plan = spark.createDataFrame([(c, b, h) for c, (b, h) in heads.items()], "conv_id long, base_id long, head long") if heads is not None else None
    got = prefix_trie(spark.createDataFrame(rows, TURNS), plan).collect()
    out = {(r[0], r[1]): tuple(r[2:]) for r in got}
    assert len(out) == len(got)
    return out


def test_nodes_match_rebuilt_conversations(spark):
    draw = random.Random(5)
    rows = made_up(draw, 60)
    heads = {c: (c - c % 5, zlib.crc32(str(c).encode()) % 9) for c in range(64)}
    heads[62] = (999, 2)  # no such conversation: only its own last turn is left
    heads[63] = (998, 5)  # and nothing at all
    draw.shuffle(rows)
    assert found(spark, rows, heads) == slow_trie(rows, heads)
    assert found(spark, rows, None) == slow_trie(rows, {})


def test_empty_table_has_no_nodes(spark):
    assert found(spark, [], None) == {}


def test_a_long_conversation_is_spread_over_tasks(spark):
    base, prime = 1177259311, 2147483629
    rows = spark.range(0, 30_000, 1, 6).selectExpr("id % 7 DIV 6 AS k", "id AS i", "id * 12345 AS x", "id AS s")
    got = running_products(rows, "k", ["i"], {"x": (base, prime), "s": (1, 1 << 62)}).collect()
    expected = {}
    for k in (0, 1):
        ids = [i for i in range(30_000) if i % 7 // 6 == k]
        x = s = 0
        for place, i in enumerate(ids, 1):
            x, s = (x + i * 12345 * pow(base, place, prime)) % prime, s + i
            expected[i] = (k, x, s, place)
    assert {r["i"]: (r["k"], r["x"], r["s"], r["place"]) for r in got} == expected


def test_powers():
    assert powers(3, np.array([0, 1, 5, 70]), 1009).tolist() == [pow(3, e, 1009) for e in (0, 1, 5, 70)]
