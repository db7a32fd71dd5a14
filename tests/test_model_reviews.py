"""Comparison, recalibration, weak segments and equal files against brute force, on made-up rows."""

import datetime as dt
import itertools
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators.calibration import recalibration
from modelyard.operators.comparison import compare_rankings
from modelyard.operators.decay import decay_alarms, evidence
from modelyard.operators.segments import weak_segments
from modelyard.plans.copies import without_renamed_copies
from modelyard.sources.lake import Lake
from modelyard.spec import REQUIRED_RAW_COLUMNS


def placement(score, others, higher):
    right = sum(o < score if higher else o > score for o in others)
    return (right + sum(o == score for o in others) / 2) / len(others)


def test_comparison_equals_all_pairs(spark):
    draw = random.Random(8)
    rows = []
    for model, skill in (("good", 0.5), ("same", 0.0), ("bad", -0.5)):
        for _ in range(160):
            y = int(draw.random() < 0.3)
            base = draw.randrange(10) / 10 + y / 5
            rows.append((model, round(base + skill * y * draw.random(), 1), round(base, 1), y))
    rows += [("one", 0.5, 0.5, 1), ("one", 0.4, 0.5, 0), ("one", 0.1, 0.5, 0)]
    got = {r["m"]: r for r in compare_rankings(spark.createDataFrame(rows, "m string, s double, o double, y int"), ["m"], "s", "o", "y").collect()}
    for model in ("good", "same", "bad"):
        mine = [r[1:] for r in rows if r[0] == model]
        pos, neg = ([r for r in mine if r[2] == y] for y in (1, 0))
        gaps = [
            [placement(r[0], [x[0] for x in b], high) - placement(r[1], [x[1] for x in b], high) for r in a]
            for a, b, high in ((pos, neg, True), (neg, pos, False))
        ]
        error = math.sqrt(sum(np.var(g, ddof=1) / len(g) for g in gaps))
        r = got[model]
        assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
        assert r["delta_roc_auc"] == pytest.approx(np.mean(gaps[0]), abs=1e-12) and r["standard_error"] == pytest.approx(error, abs=1e-9)
        assert r["real_loss"] == (np.mean(gaps[0]) + 1.96 * error < 0)
    assert got["bad"]["real_loss"] and not got["same"]["real_loss"]
    assert got["one"]["positives"] == 1 and got["one"]["delta_roc_auc"] is None and got["one"]["real_loss"] is None


def test_recalibration_is_the_closest_rising_function(spark):
    draw = random.Random(3)
    rows = [("g", draw.randrange(30) / 30, int(draw.random() < 0.4)) for _ in range(300)] + [("one", 0.2, 1), ("up", 0.1, 0), ("up", 0.2, 1)]
    got = recalibration(spark.createDataFrame(rows, "g string, s double, y int"), ["g"], "s", "y").orderBy("g", "piece").collect()
    at = sorted({r[1] for r in rows if r[0] == "g"})
    rate = lambda a, b: np.mean([y for g, s, y in rows if g == "g" and a <= s <= b])
    pieces = [r for r in got if r["g"] == "g"]
    for s in at:  # the fit is the greatest, over starts, of the least mean up to an end
        fit = max(min(rate(a, b) for b in at if b >= s) for a in at if a <= s)
        mine = next(r for r in pieces if r["from_score"] <= s <= r["to_score"])
        assert mine["calibrated_probability"] == pytest.approx(fit)
    values = [r["calibrated_probability"] for r in pieces]
    assert values == sorted(set(values)) and sum(r["n"] for r in pieces) == 300
    assert [tuple(r)[1:] for r in got if r["g"] == "up"] == [(1, 0.1, 0.1, 1, 0.0), (2, 0.2, 0.2, 1, 1.0)]


def test_weak_segments_equal_a_full_search(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(4_000):
        t = [draw.choice("abc"), draw.choice("xy"), draw.choice("01"), draw.choice([None, "k"])]
        wrong = 0.42 if t[0] == "a" and t[1] == "x" else 0.05 + 0.1 * (t[2] == "1")
        rows.append((draw.choice(["p", "q"]), *t, draw.random() >= wrong))
    columns = ["t1", "t2", "t3", "t4"]
    frame = spark.createDataFrame(rows, "env string, t1 string, t2 string, t3 string, t4 string, ok boolean")
    got = {(r["env"], r["segment"]): (r["n"], r["accuracy"]) for r in weak_segments(frame, "env", columns, F.col("ok"), 150, 0.7).collect()}
    weak = {}
    for env in "pq":
        for size in range(1, 5):
            for at in itertools.combinations(range(4), size):
                for values in itertools.product("abc", "xy", "01", "k"):
                    mine = [r[5] for r in rows if r[0] == env and all(r[i + 1] == values[i] for i in at)]
                    if len(mine) >= 150 and np.mean(mine) < 0.7:
                        weak[env, frozenset(f"{columns[i]}={values[i]}" for i in at)] = (len(mine), np.mean(mine))
    least = {k: v for k, v in weak.items() if not any(o[0] == k[0] and o[1] < k[1] for o in weak)}
    assert {(e, frozenset(s.split(" & "))): v for (e, s), v in got.items()} == {k: (v[0], pytest.approx(v[1])) for k, v in least.items()}
    assert ("p", "t1=a & t2=x") in got


def test_renamed_copies_stay_out(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    early, late = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)
    listing = [(1, "a", early, 9, "training", "prod"), (2, "b", early, 9, "scoring", "prod"), (3, "copy of a", late, 9, "training", "prod"),
               (4, "a twice", late, 18, "training", "prod"), (5, "null", late, 9, "training", "prod")]
    landed = spark.createDataFrame(listing, "file_id long, file_path string, modified_ts timestamp, size_bytes long, input_role string, environment string")
    line = lambda f, key, text="": (f, key, *[text] * (len(REQUIRED_RAW_COLUMNS) - 1))
    rows = [line(1, "x"), line(1, "y"), line(2, "x"), line(2, "y"), line(3, "y"), line(3, "x"), *[line(4, k) for k in "xyxy"], line(5, "x", None), line(5, "y", None)]
    lines = spark.createDataFrame(rows, "file_id long, " + ", ".join(f"{c} string" for c in REQUIRED_RAW_COLUMNS))
    first = without_renamed_copies(lake, landed.filter("file_id < 3"), lines)
    assert {r["file_id"] for r in first.collect()} == {1, 2}
    for _ in range(2):
        assert {r["file_id"] for r in without_renamed_copies(lake, landed, lines).collect()} == {1, 2, 4, 5}
    assert [(r["file_path"], r["original_path"]) for r in lake.read_history("renamed_files").collect()] == [("copy of a", "a")]


def test_alarms_are_rare_by_chance_and_quick_on_decay(spark):
    draw = random.Random(12)
    alarms = sum(a for _ in range(60) for *_, a in evidence(draw.random() for _ in range(400)))
    assert alarms <= 60 * 400 / 100
    series = [("m", "roc_auc", i, 0.8 - 0.01 * max(0, i - 20) + draw.random() / 100) for i in range(60)]
    series += [("m", "shift", i, 0.1 + 0.01 * max(0, i - 20)) for i in range(60)]
    rows = spark.createDataFrame(series, "model string, metric string, batch long, value double")
    got = decay_alarms(rows, ["model", "metric"], ["batch"], "value", ["shift"]).orderBy("metric", "batch").collect()
    for metric, sign in (("roc_auc", -1), ("shift", 1)):
        mine = [r for r in got if r["metric"] == metric]
        held = 1.0
        for i, r in enumerate(mine):
            share = sum(sign * o["value"] >= sign * r["value"] for o in mine[:i + 1]) / (i + 1)
            held = max(1.0, held) * 0.5 / math.sqrt(share)
            assert (r["seq"], r["rank_share"], r["evidence"], r["alarm"]) == (i + 1, pytest.approx(share), pytest.approx(held), held >= 100)
            held = 1.0 if held >= 100 else held
        assert 20 < min(r["batch"] for r in mine if r["alarm"]) < 40
