"""Small hand-built cases for the operators, odd rows included."""

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from modelyard.functions.normalize import parse_decimal, parse_int
from modelyard.operators import contract as C
from modelyard.operators import curves, registry as R
from modelyard.operators.curation import Curation, gold_features
from modelyard.spec import FEATURES, REQUIRED_RAW_COLUMNS

RAW = ", ".join(f"`{c}` string" for c in REQUIRED_RAW_COLUMNS)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _row(cid, tenure="30", total="1234.5", churn="No", **changes):
    """A made-up line that breaks no rule, with some fields changed."""
    valid = ["1", "Two year", "DSL", "Mailed check", "Yes", "Yes", "80"]
    names = ["SeniorCitizen", "Contract", "InternetService", "PaymentMethod", "TechSupport", "PaperlessBilling", "MonthlyCharges"]
    line = dict(zip(names, valid)) | {"customerID": cid, "tenure": tenure, "TotalCharges": total, "Churn": churn} | changes
    return tuple(line[c] for c in REQUIRED_RAW_COLUMNS)


def _tables(spark, rows_by_file, header=None):
    header = header or ",".join(REQUIRED_RAW_COLUMNS)
    landed, lines, ledger = [], [], []
    for i, (path, rows) in enumerate(rows_by_file.items(), start=1):
        landed.append((i, path, T0, 100 + i, "training", "prod", header))
        lines += [(i, *r) for r in rows]
        ledger.append((path, T0, 100 + i, "prod", "training", "b1", "b1", T0))
    L = spark.createDataFrame(landed, "file_id bigint, file_path string, modified_ts timestamp, size_bytes bigint, "
                              "input_role string, environment string, header string")
    Rw = spark.createDataFrame(lines, f"file_id bigint, {RAW}")
    G = spark.createDataFrame(ledger, "source_file string, source_modified_ts timestamp, source_size bigint, "
                              "environment string, input_role string, batch_id string, job_run_id string, "
                              "ingested_ts timestamp")
    return Curation(L, Rw, G)


@pytest.mark.parametrize("months, bucket", [(0, "0-6m"), (6, "0-6m"), (7, "7-24m"), (24, "7-24m"), (25, "25-48m"), (48, "25-48m"), (49, "49m+")])
def test_features_at_the_bucket_edges(spark, months, bucket):
    total = "" if months == 0 else str(months * 31.25)
    row = _row("edge", str(months), total or " ", "yes ", MonthlyCharges="40.5", InternetService="DSL", PaymentMethod="Mailed check", TechSupport="Yes")
    gold = _tables(spark, {"edge.csv": [row]}).gold.first()
    spend = 31.25 if months else 0.0
    assert (gold["tenure_bucket"], gold["avg_monthly_spend"], gold["spend_delta"]) == (bucket, spend, 40.5 - spend)
    assert [gold[c] for c in ("is_fiber", "is_echeck", "has_tech_support", "is_paperless", "churn_label")] == [0, 0, 1, 1, 1]


def test_new_lines_are_seen_by_the_next_report(spark):
    first = _tables(spark, {"a.csv": [_row("C1")]})
    assert first.status.first()["rows"] == 1
    grown = Curation(first.landed, first.rows.union(first.rows), first.ledger)
    assert grown.status.first()["rows"] == 2


def test_other_batches_are_left_out_before_the_lines_are_joined(spark):
    cur = _tables(spark, {"a.csv": [_row("C1")]})
    other = cur.ledger.selectExpr("'other.csv' AS source_file", "* EXCEPT (source_file, batch_id)", "'b2' AS batch_id").select(*cur.ledger.columns)
    both = Curation(cur.landed, cur.rows, cur.ledger.union(other))
    assert [r["batch_id"] for r in both.only(batch_id="b2").status.collect()] == ["b2"]
    assert both.only(batch_id="b2").files.count() == 0 and both.only("prod", "training").files.count() == 1


@pytest.mark.parametrize("text, value", [("7", 7), (" 7 ", 7), ("7\n", None), ("7\r", None), ("7.0", None), ("-7", -7)])
def test_a_number_has_nothing_after_it(spark, text, value):
    frame = spark.createDataFrame([(text,)], "t string")
    whole, decimal = frame.select(parse_int("t"), parse_decimal("t")).first()
    assert whole == value and decimal == (7.0 if text == "7.0" else value)


@pytest.mark.parametrize(
    "bad, reason",
    [
        (dict(Churn="Maybe"), "row_rules"),
        (dict(Contract="Forever"), "row_rules"),
        (dict(tenure="-1"), "row_rules"),
        (dict(SeniorCitizen="3"), "row_rules"),
        (dict(SeniorCitizen=None), "row_rules"),
        (dict(Churn=None), "row_rules"),
        (dict(tenure="1.5"), "row_rules"),
        (dict(tenure="x"), "row_rules"),
        (dict(TotalCharges="NaN"), "row_rules"),
        (dict(MonthlyCharges="Infinity"), "row_rules"),
        (dict(customerID="   "), "row_rules"),
        (dict(tenure="3", TotalCharges=" "), "blank_total"),
        (dict(tenure="0", TotalCharges=None), "row_rules"),
    ],
)
def test_failing_rows_reject_the_batch(spark, bad, reason):
    cur = _tables(spark, {"a.csv": [_row("C1"), _row("C2", **bad)]})
    st = cur.status.collect()[0]
    assert not st["passed"] and st["first_failure"] == reason
    assert cur.silver.count() == 0
    with pytest.raises(C.ContractError):
        C.enforce_batch(st)


def test_conflicting_duplicate_and_accepted_copies(spark):
    ok = _tables(spark, {"a.csv": [_row("C1", MonthlyCharges="80"), _row("C2")],
                         "b.csv": [_row("C1", Contract=" two YEAR ", Churn=" no")]})
    assert ok.status.collect()[0]["passed"]
    kept = {r["customerID"]: r for r in ok.silver.collect()}
    assert kept["C1"]["_source_file"] == "b.csv" and len(kept) == 2
    bad = _tables(spark, {"a.csv": [_row("C1"), _row("C1", MonthlyCharges="999")]})
    st = bad.status.collect()[0]
    assert st["first_failure"] == "conflicts" and st["conflicting_keys"] == 1
    c = bad.conflicts.collect()[0]
    assert (c["customerID"], c["copies"], c["payloads"]) == ("C1", 2, 2)


def test_null_against_value_conflicts(spark):
    cur = _tables(spark, {"a.csv": [_row("C1", InternetService=None), _row("C1")]})
    assert cur.conflicts.count() == 1


def test_only_lines_of_repeated_keys_are_compared(spark):
    rows = [_row(f"C{i}") for i in range(200)]
    cur = _tables(spark, {"a.csv": [*rows, _row(None), _row(None, tenure="31")], "b.csv": [_row("C7"), _row("C7", Churn="Yes")]})
    assert {r["customerID"]: (r["copies"], r["payloads"]) for r in cur.summary.collect()} == {None: (2, 2), "C7": (3, 2)}
    kept = {r["customerID"]: r for r in cur.deduplicated.collect()}
    assert len(kept) == cur.deduplicated.count() == 201
    assert (kept["C7"]["source_file"], kept["C7"]["Churn"], kept[None]["tenure"], kept["C8"]["source_file"]) == ("b.csv", "Yes", 31, "a.csv")


def test_few_other_keys_are_taken_for_repeated_ones(spark, monkeypatch):
    monkeypatch.setattr("modelyard.operators.curation.WORDS", 1 << 10)
    cur = _tables(spark, {"a.csv": [_row(f"C{i}") for i in range(20_000)], "b.csv": [_row(f"C{i}") for i in range(3_000)]})
    assert cur.conflicts.isEmpty() and cur.deduplicated.count() == 20_000
    assert 3_000 <= cur.summary.count() < 3_300


def test_tasks_that_count_keys_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr("modelyard.operators.curation.TASK_LINES", 100)
    monkeypatch.setattr("modelyard.operators.curation.stored", lambda df: df)
    cur = _tables(spark, {"a.csv": [_row(f"C{i}") for i in range(1_000)]})
    plan = cur.repeated._jdf.queryExecution().sparkPlan().toString()
    counted, read = re.split(r"Exchange hashpartitioning\(_hash#\d+L?, 11\), REPARTITION_BY_NUM", plan)
    assert "Aggregate(keys=[_hash" in counted and "Aggregate(keys=[_hash" not in read


def test_points_of_a_score_curve_are_not_sent_to_the_driver(spark):
    scored = spark.createDataFrame([("a", 0.9, 1), ("a", 0.2, 0), ("b", 0.5, 1)], "g string, p double, y int")
    curve = curves.score_curve(scored, ["g"], "p", "y")
    plan = curve._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastExchange" not in plan
    assert sorted((r["g"], r["s"], r["tp_gt"], r["fp_gt"]) for r in curve.collect()) == [("a", 0.2, 1, 0), ("a", 0.9, 0, 0), ("b", 0.5, 0, 0)]


def test_schema_failure_first(spark):
    header = ",".join(c for c in REQUIRED_RAW_COLUMNS if c != "Churn")
    cur = _tables(spark, {"a.csv": [_row("C1", Churn=None)]}, header=header)
    assert cur.status.collect()[0]["first_failure"] == "schema"


def test_null_flag_source_rejects_gold_only(spark):
    cur = _tables(spark, {"a.csv": [_row("C1", InternetService=None), _row("C2")]})
    assert cur.silver.count() == 2 and cur.gold.count() == 0


def test_normalisation_edges(spark):
    # Made-up raw lines exercising trimming, tabs and number forms.
    rows = [_row("C1", tenure=" 7 ", total="2.01", Churn=" yES"), _row("C2", tenure="\t7"),
            _row("C3", MonthlyCharges="-0.5"), _row("C4", MonthlyCharges=".5"), _row("C5", tenure="99999999999")]
    df = spark.createDataFrame([(1, "p", *r) for r in rows], f"file_id bigint, file_path string, {RAW}")
    n = {r["customerID"]: r for r in C.normalize(df).collect()}
    assert n["C1"]["tenure"] == 7 and n["C1"]["Churn"] == "Yes" and n["C1"]["churn_label"] == 1
    assert n["C2"]["tenure"] is None
    assert n["C3"]["MonthlyCharges"] == -0.5 and n["C4"]["MonthlyCharges"] == 0.5
    assert n["C5"]["tenure"] is None
    v = C.row_rule_violations(C.normalize(df)).collect()
    assert {(r["customerID"], r["rule"]) for r in v} >= {("C2", "tenure_range"), ("C3", "monthly_range")}


def test_tenure_buckets_and_rounding(spark):
    rows = [(t, 2.01 if t == 2 else 100.0, 50.0) for t in (0, 2, 6, 7, 24, 25, 48, 49)]
    df = spark.createDataFrame(rows, "tenure int, TotalCharges double, MonthlyCharges double").withColumns(
        {"Contract": F.lit("x"), "InternetService": F.lit("x"), "PaymentMethod": F.lit("x"),
         "TechSupport": F.lit("x"), "PaperlessBilling": F.lit("x")})
    out = {r["tenure"]: r for r in gold_features(df).collect()}
    assert [out[t]["tenure_bucket"] for t in (0, 6, 7, 24, 25, 48, 49)] == \
        ["0-6m", "0-6m", "7-24m", "7-24m", "25-48m", "25-48m", "49m+"]
    assert out[2]["avg_monthly_spend"] == 1.01  # 1.005 rounds half away from zero


TIED = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.3, 1), (0.1, 0), (0.1, 0)]


def test_curve_metrics_on_tied_scores(spark):
    df = spark.createDataFrame([("b", p, y) for p, y in TIED], "g string, p double, y int")
    m = curves.ranking_metrics(df, ["g"], "p", "y").collect()[0]
    assert m["roc_auc"] == pytest.approx(0.78125)
    assert m["pr_auc"] == pytest.approx(0.79375)
    assert m["average_precision"] == pytest.approx(0.7708333, abs=1e-6)
    pred = df.withColumn("pred", curves.decide("p", 0.5))
    t = curves.threshold_metrics(curves.confusion_counts(pred, ["g"], "pred", "y"), ["g"]).collect()[0]
    assert t["accuracy"] == t["precision"] == t["recall"] == t["f1"] == 0.75


def _brute(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None, None
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    for v in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, y in pairs if y == 1 and s >= v)
        fp = sum(1 for s, y in pairs if y == 0 and s >= v)
        ap += sum(1 for s, y in pairs if y == 1 and s == v) / len(pos) * tp / (tp + fp)
    return auc, ap


@pytest.mark.parametrize("seed", range(4))
def test_curves_against_brute_force_across_buckets(spark, seed):
    rnd = random.Random(seed)
    groups = {}
    for g in ("a", "b", "c"):
        groups[g] = [(round(rnd.choice([rnd.random(), rnd.randint(0, 20) / 20]), 6), rnd.randint(0, 1))
                     for _ in range(rnd.randint(1, 120))]
    groups["one_class"] = [(0.3, 1), (0.7, 1)]
    rows = [(g, s, y) for g, ps in groups.items() for s, y in ps]
    df = spark.createDataFrame(rows, "g string, p double, y int").repartition(7)
    got = {r["g"]: r for r in curves.ranking_metrics(df, ["g"], "p", "y", bins=10).collect()}
    approx = {r["g"]: r for r in curves.approx_roc_auc(df, ["g"], "p", "y").collect()}
    for g, ps in groups.items():
        auc, ap = _brute(ps)
        if auc is None:
            assert got[g]["roc_auc"] is None and approx[g]["approx_roc_auc"] is None
        else:
            assert got[g]["roc_auc"] == pytest.approx(auc, abs=1e-12)
            assert got[g]["average_precision"] == pytest.approx(ap, abs=1e-12)
            assert abs(approx[g]["approx_roc_auc"] - auc) <= 0.002


def test_threshold_sweep_monotone(spark):
    df = spark.createDataFrame([("b", p, y) for p, y in TIED], "g string, p double, y int")
    sw = curves.threshold_sweep(df, ["g"], "p", "y", [k / 20 for k in range(1, 20)]).orderBy("threshold").collect()
    assert len(sw) == 19
    pos = [r["tp"] + r["fp"] for r in sw]
    assert pos == sorted(pos, reverse=True)
    half = [r for r in sw if r["threshold"] == 0.5][0]
    assert (half["tp"], half["fp"], half["fn"]) == (3, 1, 1)


def _events(spark, rows):
    return spark.createDataFrame(rows, "model_name string, alias string, model_version string, model_run_id string, "
                                 "approved_by string, moved_ts timestamp")


def test_current_aliases_ties_and_history(spark):
    ev = _events(spark, [
        ("m", "staging", "9", "r9", None, T0), ("m", "staging", "10", "r10", None, T0),
        ("m", "production", "3", "r3", "a", T0), ("m", "production", "3", "r3", "a", T0 + dt.timedelta(microseconds=90)),
        ("m", "production", "5", "r5", "b", T0 + dt.timedelta(days=1)),
    ])
    cur = {r["alias"]: r for r in R.current_aliases(ev).collect()}
    assert cur["staging"]["model_version"] == "10" and cur["production"]["model_version"] == "5"
    hist = R.production_history(ev).orderBy("seq").collect()
    assert [(r["seq"], r["model_version"], r["previous_version"]) for r in hist] == [(1, "3", None), (2, "5", "3")]


def test_gates_on_the_boundary(spark):
    cands = spark.createDataFrame(
        [("m", 0.75, 0.55, 0.55, None), ("m", 0.80, 0.60, 0.60, 0.815), ("m", 0.80, 0.60, None, 0.805)],
        "model_name string, test_roc_auc double, test_average_precision double, test_f1 double, champion_roc_auc double",
    )
    g = cands.withColumns(R.gate_columns()).collect()
    assert all(g[0][n] for n in R.GATE_NAMES)
    assert not g[1]["champion_non_regression"]
    assert g[2]["champion_non_regression"] and not g[2]["minimum_f1"]


def test_promotion_refusals(spark):
    ev = _events(spark, [("m", "staging", "2", "r2", None, T0), ("m", "production", "1", "r1", "a", T0)])
    mm = spark.createDataFrame(
        [("m", "2", "r2", "b2", "prod", 0.8, True, T0)],
        "model_name string, model_version string, model_run_id string, training_batch_id string, environment string, "
        "test_roc_auc double, gate_passed boolean, registered_ts timestamp")
    req = spark.createDataFrame(
        [(0, "m", None, "ann", "PROMOTE"), (1, "m", None, "  ", "PROMOTE"), (2, "m", None, "ann", "promote"),
         (3, "m", "1", "ann", "PROMOTE")],
        "req int, model_name string, model_version string, approved_by string, confirm string")
    out = [r["refused_reason"] for r in R.promotion_checks(req, ev, mm).orderBy("req").collect()]
    assert out[0] is None and all(out[1:])
    row = R.promotion_rows(R.promotion_checks(req.filter("req = 0"), ev, mm), T0).collect()[0]
    assert (row["promoted_version"], row["previous_version"], row["model_run_id"]) == ("2", "1", "r2")


def test_feature_order_is_the_contract():
    assert FEATURES[0] == "SeniorCitizen" and FEATURES[-1] == "is_paperless" and len(FEATURES) == 11
    assert list(itertools.islice(REQUIRED_RAW_COLUMNS, 1)) == ["customerID"]
