"""A whole release on small made-up customers, up to scoring with the version in production."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from modelyard.operators.models import score_trees
from modelyard.plans import jobs as J
from modelyard.plans.jobs import release_cycle
from modelyard.sources.lake import Lake
from modelyard.spec import FEATURES, TrainingConfig

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MODEL = "m.s.x"
CONFIG = TrainingConfig(trees=5)


@pytest.fixture()
def lake(spark):
    """Version 1 is in production: a logistic model on tenure alone."""
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    runs = "run_id string, model_name string, candidate string, training_batch_id string, environment string, params string, decision_threshold double, feature_list string, validation_roc_auc double, validation_average_precision double, validation_f1 double, test_roc_auc double, test_average_precision double, test_f1 double, intercept double, weights array<double>, started_ts timestamp"
    metrics = "model_name string, model_version string, model_run_id string, training_batch_id string, job_run_id string, environment string, validation_roc_auc double, test_roc_auc double, test_average_precision double, test_f1 double, champion_roc_auc double, gate_passed boolean, gate_results string, registered_ts timestamp"
    events = "model_name string, alias string, model_version string, model_run_id string, approved_by string, moved_ts timestamp"
    weights = [1.0 if f == "tenure" else 0.0 for f in FEATURES]
    for name, schema, rows in (
        ("training_runs", runs, [("r1", MODEL, "logreg_baseline", "b0", "prod", "{}", 0.5, None, *[0.7] * 6, -20.0, weights, T0)]),
        ("model_metrics", metrics, [(MODEL, "1", "r1", "b0", "b0", "prod", 0.7, 0.7, 0.6, 0.6, None, True, "{}", T0)]),
        ("alias_events", events, [(MODEL, a, "1", "r1", None, T0) for a in ("candidate", "staging", "production")]),
    ):
        lake.append_history(spark.createDataFrame(rows, schema), name)
    return lake


def customers(spark, label):
    """400 customers that differ in tenure and monthly charges."""
    def level(name):
        return F.col(name).cast("double") if name in ("tenure", "MonthlyCharges") else F.lit(0.0)

    rows = spark.range(400).withColumns({"tenure": F.col("id") % 20, "MonthlyCharges": F.floor(F.col("id") / 20)})
    return rows.select(
        F.format_string("C%03d", "id").alias("customerID"), *[level(f).alias(f) for f in FEATURES],
        F.expr(label).cast("int").alias("churn_label"), F.lit("b1").alias("_batch_id"), F.lit("b1").alias("_job_run_id"),
    )


def stored_features(gold):
    own = gold.select(F.lit("prod").alias("environment"), F.lit("s1").alias("batch_id"), F.lit(1).cast("long").alias("gold_version"), "customerID", *FEATURES)
    older = own.withColumns({"gold_version": F.lit(0).cast("long"), "tenure": F.lit(99.0)})
    return own.unionAll(own.limit(7)).unionAll(older).unionAll(own.withColumn("environment", F.lit("dev")))


def test_promoted_trees_score_as_they_did_in_training(spark, lake, monkeypatch):
    fits, fit = [], J.fit_candidates
    monkeypatch.setattr(J, "fit_candidates", lambda *args: fits.append(fit(*args)) or fits[-1])
    # Long-standing customers leave if they pay little, new ones if they pay much: no line parts them.
    gold = customers(spark, "(tenure < 10) = (MonthlyCharges < 10)")
    lake.write_batch(gold, "gold", "prod", "b1")
    released, report = release_cycle(lake, stored_features(gold), "prod", MODEL, "b1", "ann", "PROMOTE", config=CONFIG, now=T0 + dt.timedelta(1))
    assert report.stages_done == ["retrain", "release_gates", "promote", "score"] and report.stage is None, report
    assert fits[0].winner == "gradient_boosting"
    got = {r["customerID"]: r for r in released.collect()}
    assert len(got) == released.count() == 400
    assert {(r["batch_id"], r["gold_version"], r["model_version"]) for r in got.values()} == {("s1", 1, "2")}
    trained = {r["customerID"]: r["churn_probability"] for r in score_trees(fits[0].trees, gold).collect()}
    assert {c: r["churn_probability"] for c, r in got.items()} == trained
    assert all(r["churn_prediction"] == (r["churn_probability"] >= 0.5) for r in got.values())
    # The daily job finds the same model through the alias.
    daily, _ = J.score_batch(lake, "prod", MODEL, "production", "b1")
    assert {r["customerID"]: r["churn_probability"] for r in daily.collect()} == trained

    # Run again, nothing is trained, registered or promoted twice, and no prediction is replaced.
    moves = lake.read_history("alias_events").count()
    again, report = release_cycle(lake, stored_features(gold), "prod", MODEL, "b1", "ann", "PROMOTE", config=CONFIG, now=T0 + dt.timedelta(2))
    assert report.stage is None and len(fits) == 1 and lake.read_history("alias_events").count() == moves
    assert lake.read_history("model_metrics").count() == 2
    assert released.count() == again.count() == 400


def test_failed_gate_leaves_production_alone(spark, lake):
    gold = customers(spark, "crc32(string(id)) % 3 = 0")
    lake.write_batch(gold, "gold", "prod", "b1")
    released, report = release_cycle(lake, stored_features(gold), "prod", MODEL, "b1", "ann", "PROMOTE", config=CONFIG, now=T0 + dt.timedelta(1))
    assert report.stage == "release_gates" and "minimum_roc_auc" in report.reason and report.stages_done == ["retrain", "score"]
    assert lake.read_history("alias_events").filter("alias = 'production'").count() == 1
    rows = released.collect()
    assert {r["model_version"] for r in rows} == {"1"} and len(rows) == 400 and not any(r["churn_prediction"] for r in rows)


def test_untrained_batch_is_reported_and_production_scores(spark, lake):
    gold = customers(spark, "tenure < 10")
    lake.write_batch(gold.limit(0), "gold", "prod", "b1")
    released, report = release_cycle(lake, stored_features(gold), "prod", MODEL, "b1", "ann", "PROMOTE", config=CONFIG)
    assert report.stage == "retrain" and "empty" in report.reason and released.count() == 400
    assert lake.read_history("job_reports").first()["failed_stage"] == "retrain"
