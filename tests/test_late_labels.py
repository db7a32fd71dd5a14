"""Late labels, fairness and reproduction on small made-up tables with results worked out by hand."""

import datetime as dt
import math
import tempfile

import pytest

from modelyard.operators.declared import DataContract, contract_violations
from modelyard.operators.ledger import compacted
from modelyard.plans import late_labels as L
from modelyard.sources.lake import Lake
from modelyard.spec import FEATURES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def _probability(tenure):
    return 1 / (1 + math.exp(-(2.0 - 0.5 * tenure)))


@pytest.fixture(scope="module")
def tables(spark):
    """Batch "full" has all labels, "part" lacks one; both of model version 1, run r1."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    people = {"A": (1, 0, "yes"), "B": (0, 2, "NO "), "C": (0, 8, "No"), "D": (1, 10, "Yes")}
    predictions, features, labels = [], [], []
    for batch in ("full", "part"):
        for name, (senior, tenure, churn) in people.items():
            p = _probability(tenure)
            predictions.append((batch, "prod", name, p, int(p >= 0.5), T0 + DAY, "j", "m.s.x", "production", "1", "r1", 0, 0.5))
            features.append((batch, "prod", 0, name, senior, tenure, *[0.0] * 4, *[0] * 5))
            if (batch, name) != ("part", "D"):
                labels.append((batch, "prod", name, churn, T0 + 20 * DAY))
    labels += [
        ("full", "prod", "A", "no", T0 + 19 * DAY),  # corrected later
        ("full", "prod", "A", "Maybe", T0 + 30 * DAY),  # unreadable
        ("full", "prod", "stranger", "yes", T0 + 20 * DAY),
        ("part", "dev", "D", "yes", T0 + 20 * DAY),
    ]
    predictions.append(predictions[0])
    rows = {
        "stored_predictions": (predictions, "_batch_id string, _environment string, customerID string, churn_probability double, churn_prediction int, _scored_ts timestamp, _job_run_id string, _model_name string, _model_alias string, _model_version string, _model_run_id string, _gold_version long, _decision_threshold double"),
        "scoring_features": (features, "batch_id string, environment string, gold_version long, customerID string, SeniorCitizen int, tenure int, MonthlyCharges double, TotalCharges double, avg_monthly_spend double, spend_delta double, is_month_to_month int, is_fiber int, is_echeck int, has_tech_support int, is_paperless int"),
        "label_arrivals": (labels, "batch_id string, environment string, customerID string, Churn string, arrived_ts timestamp"),
        "training_profiles": ([("m.s.x", "1", "r1", "b", "prod", f, 3.0 if f == "tenure" else 0.0, 4.0, 9, T0) for f in FEATURES], "model_name string, model_version string, model_run_id string, training_batch_id string, environment string, feature string, training_mean double, training_stddev double, training_rows long, profiled_ts timestamp"),
        "training_runs": ([("r1", 2.0, [-0.5 if f == "tenure" else 0.0 for f in FEATURES])], "run_id string, intercept double, weights array<double>"),
        "alias_events": ([("m.s.x", "production", "1", "r1", None, T0), ("m.s.x", "production", "2", "r2", None, T0 + 2 * DAY)], "model_name string, alias string, model_version string, model_run_id string, approved_by string, moved_ts timestamp"),
    }
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_backfill_monitors_only_complete_batches(spark, tables):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = {r["metric"]: r for r in L.label_arrival_backfill(spark, tables, lake).collect()}
    # Labels 1, 0, 0, 1 against decisions 1, 1, 0, 0 with falling probabilities.
    assert {r["batch_id"] for r in got.values()} == {"full"} and len(got) == 6
    assert got["accuracy"]["value"] == 0.5 and got["f1"]["value"] == 0.5 and got["roc_auc"]["value"] == 0.5
    assert got["prediction_positive_rate"]["value"] == 0.5 and got["accuracy"]["scored_rows"] == 4
    assert got["max_feature_mean_shift:tenure"]["value"] == 0.5
    assert [tuple(r) for r in lake.read_history("label_backlog").collect()] == [("prod", "part", "labels still missing")]
    assert lake.read_history("monitoring_metrics").count() == 6
    assert {r["metric"] for r in lake.read_history("monitoring_breaches").collect()} == {m for m, r in got.items() if not r["passed"]}


def test_fairness_gaps(spark, tables):
    (r,) = L.fairness_review(spark, tables).collect()
    # Seniors A and D are both churners, so they have no one to flag wrongly.
    assert tuple(r) == ("prod", "full", 2, 2, 0.0, None, None)


def test_predictions_are_reproduced(spark, tables):
    got = {r["batch_id"]: r for r in L.reproduce_predictions(spark, tables).collect()}
    assert all(tuple(r)[2:] == (4, 0, 0, 0, 0, 1, True) for r in got.values()) and len(got) == 2


def test_compaction_is_stable(spark):
    schema = "source_file string, source_modified_ts timestamp, source_size long, environment string, input_role string, batch_id string, job_run_id string, ingested_ts timestamp"
    rows = [("a", T0, 1, "prod", "training", b, j, T0 + k * DAY) for b, j, k in (("1", "1", 0), ("1", "9", 1), ("2", "2", 0))]
    once = compacted(spark.createDataFrame(rows + [rows[0]], schema))
    assert sorted((r["batch_id"], r["job_run_id"], r["ingested_ts"].day) for r in once.collect()) == [("1", "9", 2), ("2", "2", 1)]
    assert sorted(map(tuple, compacted(once).collect())) == sorted(map(tuple, once.collect()))


def test_declared_contract(spark):
    contract = DataContract("things", ("id", "kind", "size", "gone"), "id", {"kind": ("Red", "blue")}, {"size": 1})
    rows = [(1, " red", 2.0), (1, "RED ", 2.0), (2, "green", float("nan")), (3, "blue", 5.0), (3, "blue", 6.0), (None, None, 0.5)]
    got = contract_violations(spark.createDataFrame(rows, "id int, kind string, size double"), contract).collect()
    found = {(r["rule"], r["column_name"]): r["violations"] for r in got}
    assert found == {
        ("required", "id"): 0, ("required", "kind"): 0, ("required", "size"): 0, ("required", "gone"): 1,
        ("key", "id"): 1, ("domain", "kind"): 2, ("minimum", "size"): 2, ("conflict", "id"): 1,
    }
    assert not any(r["accepted"] for r in got) and all(r["passed"] == (r["violations"] == 0) for r in got)
