"""Batches monitored from a stream of labels, against the same rules applied row by row."""

import datetime as dt
import random
import tempfile

import pytest

from modelyard.sources.lake import Lake
from modelyard.streaming.label_monitor import LabelMonitor

T0 = dt.datetime(2026, 3, 1)
DAY = dt.timedelta(days=1)
ARRIVAL = "environment string, batch_id string, customerID string, Churn string, arrived_ts timestamp"
PREDICTIONS = (
    "_environment string, _batch_id string, customerID string, churn_probability double, churn_prediction int, _scored_ts timestamp, "
    "_job_run_id string, _model_name string, _model_alias string, _model_version string, _model_run_id string, _gold_version long, _decision_threshold double"
)


def predictions(batches):
    rows = []
    for name, (people, scored, runs) in batches.items():
        for i in range(people):
            p = (i * 37 % 10) / 10
            rows.append(("prod", name, f"C{i}", p, int(p >= 0.5), T0 + scored * DAY, f"run{i % runs}", "m", "a", "1", "r", 0, 0.5))
    return rows


def expected(predicted, arrivals):
    """Status, completion time, accuracy and ROC-AUC of each batch."""
    read = {"yes": 1, "no": 0}
    latest, out = max(a[4] for a in arrivals), {}
    for batch in {p[1] for p in predicted}:
        own = {p[2]: p for p in predicted if p[1] == batch}
        labels = {c: [] for c in own}
        for environment, b, c, churn, at in arrivals:
            if (environment, b) == ("prod", batch) and c in own and (churn or "").strip(" ").lower() in read:
                labels[c].append((at, read[churn.strip(" ").lower()]))
        if len({p[6] for p in own.values()}) > 1:
            out[batch] = ("refused", None, None, None)
        elif all(labels.values()):
            done = max(min(x)[0] for x in labels.values())
            y = {c: max(v for v in x if v[0] <= done)[1] for c, x in labels.items()}
            pairs = [(own[a][3], own[b][3]) for a in own for b in own if y[a] > y[b]]
            auc = sum((p > n) + (p == n) / 2 for p, n in pairs) / len(pairs) if pairs else None
            out[batch] = ("monitored", done, sum(own[c][4] == y[c] for c in own) / len(own), auc)
        else:
            late = latest - next(iter(own.values()))[5] > 45 * DAY
            out[batch] = ("overdue" if late else "waiting", None, None, None)
    return out


def found(monitor):
    return {r["batch_id"]: (r["status"], r["completed_ts"], r["accuracy"], r["roc_auc"]) for r in monitor.report().collect()}


def same(got, want):
    assert got.keys() == want.keys()
    for batch, row in want.items():
        assert got[batch][:2] == row[:2] and got[batch][2:] == pytest.approx(row[2:]), batch


def feed(spark, folder, rows):
    """One more file of arrivals, and the stream over all of them."""
    spark.createDataFrame(rows, ARRIVAL).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ARRIVAL).parquet(folder)


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_labels_in_any_order(spark, lake):
    rng = random.Random(7)
    predicted = predictions({"a": (9, 0, 1), "b": (12, 1, 1), "late": (5, 0, 1), "new": (5, 40, 1), "mixed": (6, 0, 2)})
    # Made-up arrivals: corrections, unreadable words, strangers; "late" and "new" lack a customer.
    arrivals = [
        ("prod", p[1], p[2], rng.choice(["Yes", " no ", "NO", "yes", "maybe", None]), T0 + rng.randrange(1, 50) * DAY)
        for p in predicted * 6 if not (p[1] in ("late", "new") and p[2] == "C3")
    ] + [("prod", "a", "stranger", "yes", T0 + 60 * DAY), ("dev", "late", "C3", "yes", T0)]
    rng.shuffle(arrivals)
    monitor = LabelMonitor(lake, spark.createDataFrame(predicted + predicted[:3], PREDICTIONS), lateness=100 * DAY)
    for part in range(3):
        monitor.start(feed(spark, f"{lake.root}/in", arrivals[part::3])).awaitTermination()
    monitor.finish()
    want = expected(predicted, arrivals)
    assert {s for s, *_ in want.values()} == {"monitored", "overdue", "waiting", "refused"}
    same(found(monitor), want)


def test_decided_once_while_the_feed_goes_on(spark, lake):
    predicted = predictions({"a": (4, 0, 1), "slow": (2, 0, 1)})
    table = spark.createDataFrame(predicted, PREDICTIONS)
    first = [("prod", "a", f"C{i}", "yes" if i % 2 else "no", T0 + (i + 1) * DAY) for i in range(4)]
    monitor = LabelMonitor(lake, table, lateness=2 * DAY)
    monitor.start(feed(spark, f"{lake.root}/in", first)).awaitTermination()
    assert {s for s, *_ in found(monitor).values()} == {"waiting"}
    # A label that comes two days later decides "a"; a restart and later corrections change nothing.
    second = [("prod", "slow", "C0", "no", T0 + 6 * DAY)]
    monitor.start(feed(spark, f"{lake.root}/in", second)).awaitTermination()
    decided = found(monitor)["a"]
    assert decided[:2] == ("monitored", T0 + 4 * DAY)
    third = [("prod", "a", f"C{i}", "yes", T0 + 50 * DAY) for i in range(4)]
    for rows in (third, third):
        monitor = LabelMonitor(lake, table, lateness=2 * DAY)
        monitor.start(feed(spark, f"{lake.root}/in", rows)).awaitTermination()
        monitor.finish()
    assert found(monitor)["a"] == decided and found(monitor)["slow"][0] == "overdue"
    assert lake.read_history("monitored_batches").count() == 1
    assert lake.read_history("overdue_batches").select("batch_id").collect() == [("slow",)]
    # Overdue labels can still complete a batch.
    monitor.start(feed(spark, f"{lake.root}/in", [("prod", "slow", "C1", "no", T0 + 60 * DAY)])).awaitTermination()
    monitor.finish()
    assert found(monitor)["slow"][:2] == ("monitored", T0 + 60 * DAY)


def test_no_arrival_yet(spark, lake):
    monitor = LabelMonitor(lake, spark.createDataFrame(predictions({"a": (2, 0, 1)}), PREDICTIONS))
    monitor.finish()
    assert found(monitor) == {"a": ("waiting", None, None, None)}
