"""Distances between distributions against exact ones. All rows are made up."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import distribution as D
from modelyard.plans.distribution import check_distributions, record_training_distributions
from modelyard.sources.lake import Lake
from modelyard.spec import FEATURES

COLUMNS = "environment string, batch_id string, gold_version long, customerID string, " + ", ".join(f"`{f}` double" for f in FEATURES)


def exact(a, b):
    a, b = (np.sort(np.nan_to_num(np.asarray(x, float), nan=np.inf, posinf=1e308)) for x in (a, b))
    at = np.concatenate((a, b))
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def made_up(draw, batch, n, spread):
    def row(i):
        tenure = draw.choice([1, 6, 7, 30, 60])
        values = [draw.gauss(50, spread), float(i % 2), draw.choice([0.0, 1.0, float("nan")]), draw.random() ** 4, 7.0]
        return ("prod", batch, 0, f"C{i}", *[float(tenure) if f == "tenure" else values[k % 5] for k, f in enumerate(FEATURES)])

    return [row(i) for i in range(n)]


@pytest.fixture(scope="module")
def batches():
    draw = random.Random(1)
    return {"t1": made_up(draw, "t1", 7_000, 5), "t2": made_up(draw, "t2", 2_000, 9), "wide": made_up(draw, "wide", 3_000, 30), "few": made_up(draw, "few", 4, 5)}


def test_distances_of_merged_parts(spark, batches):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in ("t1", "t2"):
        record_training_distributions(lake, spark.createDataFrame(batches[name], COLUMNS).repartition(5))
    scored = spark.createDataFrame([*batches["wide"], *batches["wide"][:50], *batches["few"]], COLUMNS)
    got = {(r["batch_id"], r["segment"], r["feature"]): r for r in check_distributions(lake, scored).collect()}
    reference = [*batches["t1"], *batches["t2"]]
    at = COLUMNS.split(", ").index("`tenure` double")
    segments = {"all": lambda r: True, "0-6m": lambda r: r[at] <= 6}
    for name in ("wide", "few"):
        for segment, inside in segments.items():
            rows = [r for r in batches[name] if inside(r)]
            for k, f in enumerate(FEATURES):
                if rows:
                    r = got[name, segment, f]
                    assert r["scored_rows"] == len(rows)
                    assert abs(r["distance"] - exact([x[4 + k] for x in rows], [x[4 + k] for x in reference if inside(x)])) < 0.01
    # The spread of the first feature changed, its mean didn't.
    assert got["wide", "all", FEATURES[0]]["distance"] > 0.3 > got["wide", "all", "tenure"]["distance"]


def test_merged_parts_agree_with_the_whole(spark, batches):
    rows = spark.createDataFrame(batches["t1"], COLUMNS).withColumn("part", (F.rand(3) * 20).cast("int"))
    whole = D.summaries(rows, ["environment"])
    parts = D.merged(D.summaries(rows, ["environment", "part"]), ["environment", "feature"])
    far = D.distances(parts, whole, ["environment", "feature"]).agg(F.max("distance"), F.count("distance"), F.min("summarised_rows")).first()
    assert far[0] <= 2 * D.ERROR + 0.5 / D.QUANTILES and far[1:] == (len(FEATURES), 7_000)
