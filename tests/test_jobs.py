"""Lifecycle of the write-through jobs on small hand-built tables, in a fresh lake."""

import datetime as dt
import tempfile

import pytest

from modelyard.operators import contract as C
from modelyard.operators.ledger import ledger_entries, new_files_for
from modelyard.plans import jobs as J
from modelyard.plans.jobs import LEDGER_SCHEMA
from modelyard.sources.lake import Lake, validate_batch_id
from modelyard.spec import REQUIRED_RAW_COLUMNS, TrainingConfig

RAW = ", ".join(f"`{c}` string" for c in REQUIRED_RAW_COLUMNS)
HEADER = ",".join(REQUIRED_RAW_COLUMNS)
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LANDED = ("file_id bigint, file_path string, modified_ts timestamp, size_bytes bigint, input_role string, "
          "environment string, header string")


def _line(fid, cid, tenure="31", total="1317.5", churn="No", monthly="42.5"):
    return (fid, cid, "1", tenure, "Two year", "Fiber optic", "Credit card (automatic)", "No", "Yes", monthly, total, churn)


@pytest.fixture()
def lake(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lk = Lake(spark, root)
    lk.append_history(spark.createDataFrame([], LEDGER_SCHEMA), "ingestion_ledger")
    return lk


def _landing(spark, files, lines):
    return spark.createDataFrame(files, LANDED), spark.createDataFrame(lines, f"file_id bigint, {RAW}")


def test_batch_id_must_be_a_safe_path_component():
    for bad in (".", "..", "a/b", "", "x y"):
        with pytest.raises(ValueError):
            validate_batch_id(bad)
    assert validate_batch_id("run-1.2_x") == "run-1.2_x"


def test_ingest_then_retry_then_other_batch(spark, lake):
    files = [(1, "landing/prod/training/a.csv", T0, 10, "training", "prod", HEADER),
             (2, "landing/prod/training/b.csv", T0, 20, "training", "prod", HEADER),
             (3, "landing/prod/training/empty.csv", T0, 5, "training", "prod", HEADER)]
    lines = [_line(1, "C1"), _line(1, "C1"), _line(2, "C2")]
    landed, rows = _landing(spark, files, lines)
    first = J.ingest_bronze(lake, landed, rows, "prod", "training", "b1", now=T0)
    assert first.bronze.count() == 3 and first.ledger_rows_added == 2 and first.version == 0
    again = J.ingest_bronze(lake, landed, rows, "prod", "training", "b1", now=T0 + dt.timedelta(hours=1))
    assert again.bronze.count() == 3 and again.ledger_rows_added == 0 and again.version == 1
    assert lake.read_history("ingestion_ledger").count() == 2
    with pytest.raises(J.StageFailed):
        J.ingest_bronze(lake, landed, rows, "prod", "training", "b2", now=T0)
    # The same file replaced in place (new size) is new for another batch.
    landed2, rows2 = _landing(spark, [(4, "landing/prod/training/a.csv", T0, 11, "training", "prod", HEADER)],
                              [_line(4, "C1")])
    third = J.ingest_bronze(lake, landed2, rows2, "prod", "training", "b2", now=T0)
    assert third.bronze.count() == 1


def test_only_lines_of_new_files_are_counted(spark):
    files = [(i, f"{i}.csv", T0, 10, "training", "prod", HEADER) for i in range(4)]
    landed, rows = _landing(spark, files, [_line(i, f"C{n}") for i in (0, 1, 2, 9) for n in range(i + 1)])
    known = ledger_entries(landed.filter("file_id = 1"), "prod", "training", "b0", "b0", T0)
    new = new_files_for(landed, rows, known, "prod", "training", "b1")
    assert {(r["file_id"], r["line_count"]) for r in new.collect()} == {(0, 1), (2, 3)}
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    # One count, above the join that keeps the lines of new files.
    assert plan.count("count(1)") == 1 and plan.index("count(1)") < plan.index("LeftSemi")


def test_ingest_rejects_bad_parameters_and_headers(spark, lake):
    landed, rows = _landing(spark, [(1, "x.csv", T0, 1, "scoring", "prod", "customerID,tenure")], [_line(1, "C1")])
    with pytest.raises(ValueError):
        J.ingest_bronze(lake, landed, rows, "qa", "scoring", "b1")
    with pytest.raises(ValueError):
        J.ingest_bronze(lake, landed, rows, "prod", "serving", "b1")
    with pytest.raises(J.StageFailed):
        J.ingest_bronze(lake, landed, rows, "prod", "scoring", "b1")


def test_silver_gold_and_contract_failure(spark, lake):
    files = [(1, "f.csv", T0, 10, "training", "prod", HEADER)]
    landed, rows = _landing(spark, files, [_line(1, "north-7"), _line(1, "north-7"), _line(1, "east-12", churn="YES "), _line(1, "new", tenure="0", total="")])
    J.ingest_bronze(lake, landed, rows, "prod", "training", "ok", now=T0)
    silver, v = J.clean_silver(lake, "prod", "ok")
    assert {r["customerID"] for r in silver.collect()} == {"north-7", "east-12", "new"} and silver.count() == 3 and v == 0
    gold, _ = J.build_gold(lake, "prod", "ok")
    assert {(r["customerID"], r["tenure_bucket"], r["churn_label"]) for r in gold.collect()} == {
        ("north-7", "25-48m", 0), ("east-12", "25-48m", 1), ("new", "0-6m", 0)}
    landed_b, rows_b = _landing(spark, [(2, "g.csv", T0, 10, "training", "prod", HEADER)],
                                [_line(2, "west-3"), _line(2, "west-3", monthly="42.6")])
    J.ingest_bronze(lake, landed_b, rows_b, "prod", "training", "bad", now=T0)
    with pytest.raises(C.ContractError, match="conflicts"):
        J.clean_silver(lake, "prod", "bad")
    assert lake.versions("silver", "prod", "bad") == []


def _registry(spark, lake):
    lake.append_history(spark.createDataFrame(
        [("m.s.x", "candidate", "1", "r1", None, T0), ("m.s.x", "staging", "1", "r1", None, T0)],
        "model_name string, alias string, model_version string, model_run_id string, approved_by string, "
        "moved_ts timestamp"), "alias_events")
    lake.append_history(spark.createDataFrame(
        [("m.s.x", "1", "r1", "b0", "b0", "prod", 0.8, 0.8, 0.6, 0.6, None, True, "{}", T0)],
        "model_name string, model_version string, model_run_id string, training_batch_id string, "
        "job_run_id string, environment string, validation_roc_auc double, test_roc_auc double, "
        "test_average_precision double, test_f1 double, champion_roc_auc double, gate_passed boolean, "
        "gate_results string, registered_ts timestamp"), "model_metrics")


def test_promotion_is_one_alias_event_and_refusals_write_nothing(spark, lake):
    _registry(spark, lake)
    with pytest.raises(J.PromotionRefused):
        J.promote(lake, "m.s.x", "  ", "PROMOTE")
    with pytest.raises(J.PromotionRefused):
        J.promote(lake, "m.s.x", "ann", "yes")
    with pytest.raises(J.PromotionRefused):
        J.promote(lake, "m.s.x", "ann", "PROMOTE", version="2")
    assert lake.read_history("alias_events").count() == 2
    row = J.promote(lake, "m.s.x", "ann", "PROMOTE", now=T0).collect()[0]
    assert (row["promoted_version"], row["previous_version"]) == ("1", None)
    prod = lake.read_history("alias_events").filter("alias = 'production'").collect()
    assert len(prod) == 1 and prod[0]["approved_by"] == "ann"


def test_monitoring_appends_before_failing(spark, lake):
    features = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_spend", "spend_delta",
                "is_month_to_month", "is_fiber", "is_echeck", "has_tech_support", "is_paperless"]
    lake.append_history(spark.createDataFrame(
        [("m.s.x", "1", "r1", "b0", "prod", f, 0.0, 1.0, 10, T0) for f in features],
        "model_name string, model_version string, model_run_id string, training_batch_id string, "
        "environment string, feature string, training_mean double, training_stddev double, training_rows bigint, "
        "profiled_ts timestamp"), "training_profiles")
    lake.append_history(spark.createDataFrame(
        [("r1", "m.s.x", "logreg_baseline", "b0", "prod", "{}", 0.5, None, 0.8, 0.6, 0.6, 0.8, 0.6, 0.6,
          0.0, [0.0] * 11, T0)],
        "run_id string, model_name string, candidate string, training_batch_id string, environment string, "
        "params string, decision_threshold double, feature_list string, validation_roc_auc double, "
        "validation_average_precision double, validation_f1 double, test_roc_auc double, "
        "test_average_precision double, test_f1 double, intercept double, weights array<double>, "
        "started_ts timestamp"), "training_runs")
    _registry(spark, lake)
    landed, rows = _landing(spark, [(1, "s.csv", T0, 10, "scoring", "dev", HEADER)],
                            [_line(1, f"C{i}", churn="Yes" if i % 2 else "No") for i in range(6)])
    preds, report = J.daily_scoring(lake, landed, rows, "dev", "m.s.x", "d1", now=T0)
    assert preds is not None and preds.count() == 6
    assert report.stage == "monitor" and "breached" in report.reason
    kept = lake.read_history("job_reports").first()
    assert (kept["job"], kept["failed_stage"], kept["reason"]) == ("daily_scoring", "monitor", report.reason)
    assert lake.read_history("monitoring_metrics").count() == 6


def test_retraining_again_registers_no_second_version(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    _registry(spark, lake)
    known = lake.read_history("model_metrics").count()
    landed, rows = _landing(spark, [(1, "t.csv", T0, 10, "training", "prod", HEADER)],
                            [_line(1, f"C{i:03}", churn="Yes" if i % 3 == 0 else "No") for i in range(90)])
    found = []
    for day in range(2):
        record, report = J.weekly_retraining(lake, landed, rows, "prod", "m.s.x", "t1", TrainingConfig(trees=2), now=T0 + dt.timedelta(days=day))
        assert report.stages_done == ["ingest", "silver", "gold", "retrain"], report
        # Every customer looks alike, so the model can't rank them.
        assert report.stage == "release_gates" and "minimum_roc_auc" in report.reason
        found.append(record.first())
    assert found[0] == found[1] and lake.read_history("model_metrics").count() == known + 1
    assert lake.read_history("job_reports").count() == 2
