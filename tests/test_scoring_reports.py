"""Scoring, ranking metrics, decisions and drift on real batches, against brute force.

The prod scoring batches of the sf0.01 tables are all rejected by the contract, so these
checks score the accepted dev scoring batches with the dev production version.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.operators import curves
from modelyard.plans import scoring
from modelyard.sources.tables import Tables
from modelyard.spec import FEATURES


@pytest.fixture(scope="module")
def dev_preds(spark, sf01):
    preds, cur = scoring.scored_scoring_batches(spark, sf01, "dev", alias="production")
    return preds, cur, preds.toPandas()


def _brute_metrics(g: pd.DataFrame):
    s = g["churn_probability"].round(6).to_numpy()
    y = g["churn_label"].to_numpy()
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ap = pr = 0.0
    prev = None
    for v in sorted(set(s), reverse=True):
        tp, fp = ((s >= v) & (y == 1)).sum(), ((s >= v) & (y == 0)).sum()
        p = ((s == v) & (y == 1)).sum() / len(pos)
        prec = tp / (tp + fp)
        ap += p * prec
        pr += p * (prec + (prec if prev is None else prev)) / 2
        prev = prec
    return auc, ap, pr


def test_probabilities_follow_the_stored_coefficients(spark, sf01, dev_preds):
    _, cur, pdf = dev_preds
    assert len(pdf) > 0 and set(pdf["_model_alias"]) == {"production"}
    run = pdf["_model_run_id"].iloc[0]
    row = Tables(spark, sf01).training_runs.filter(F.col("run_id") == run).collect()[0]
    gold = cur.gold.toPandas().merge(pdf, on=["_batch_id", "customerID"])
    z = row["intercept"] + gold[list(FEATURES)].astype(float).to_numpy() @ np.array(row["weights"])
    np.testing.assert_allclose(gold["churn_probability"], 1 / (1 + np.exp(-z)), rtol=1e-12)
    assert len(gold) == len(pdf)
    assert ((pdf["churn_probability"] >= 0.5).astype(int) == pdf["churn_prediction"]).all()


def test_ranking_metrics_match_brute_force(dev_preds):
    preds, _, pdf = dev_preds
    got = {r["_batch_id"]: r for r in
           curves.ranking_metrics(preds, ["_batch_id"], "churn_probability", "churn_label").collect()}
    approx = {r["_batch_id"]: r for r in
              curves.approx_roc_auc(preds, ["_batch_id"], "churn_probability", "churn_label").collect()}
    for batch, g in pdf.groupby("_batch_id"):
        auc, ap, pr = _brute_metrics(g)
        assert got[batch]["roc_auc"] == pytest.approx(auc, abs=1e-12)
        assert got[batch]["average_precision"] == pytest.approx(ap, abs=1e-12)
        assert got[batch]["pr_auc"] == pytest.approx(pr, abs=1e-12)
        assert abs(approx[batch]["approx_roc_auc"] - auc) <= 0.002
        assert got[batch]["positives"] == (g["churn_label"] == 1).sum()


def test_decisions_sweep_and_top_risk_match_brute_force(dev_preds):
    preds, _, pdf = dev_preds
    counts = {r["_batch_id"]: r for r in
              curves.confusion_counts(preds, ["_batch_id"], "churn_prediction", "churn_label").collect()}
    sweep = curves.threshold_sweep(preds, ["_batch_id"], "churn_probability", "churn_label",
                                   scoring.SWEEP_THRESHOLDS).collect()
    for batch, g in pdf.groupby("_batch_id"):
        p, y = g["churn_prediction"], g["churn_label"]
        c = counts[batch]
        assert (c["n"], c["tp"], c["fp"], c["fn"]) == (len(g), ((p == 1) & (y == 1)).sum(),
                                                      ((p == 1) & (y == 0)).sum(), ((p == 0) & (y == 1)).sum())
        s = g["churn_probability"].round(6)
        for r in (r for r in sweep if r["_batch_id"] == batch):
            hit = s >= r["threshold"]
            assert r["tp"] == (hit & (y == 1)).sum() and r["tn"] == (~hit & (y == 0)).sum()
    from pyspark.sql import Window

    w = Window.partitionBy("_batch_id").orderBy(F.desc(curves.rounded_score("churn_probability")), "customerID")
    top = preds.withColumn("rank", F.row_number().over(w)).filter("rank <= 20").toPandas()
    for batch, g in pdf.groupby("_batch_id"):
        want = g.assign(s=g["churn_probability"].round(6)).sort_values(["s", "customerID"], ascending=[False, True])
        assert list(top[top["_batch_id"] == batch].sort_values("rank")["customerID"]) == list(want["customerID"][:20])


def test_calibration_matches_pandas(dev_preds):
    preds, _, pdf = dev_preds
    got = {(r["_batch_id"], r["decile"]): r for r in
           curves.calibration(preds, ["_batch_id"], "churn_probability", "churn_label").collect()}
    pdf = pdf.assign(decile=np.minimum(np.floor(pdf["churn_probability"] * 10), 9).astype(int))
    want = pdf.groupby(["_batch_id", "decile"]).agg(
        n=("churn_label", "size"), mean_probability=("churn_probability", "mean"), churn_rate=("churn_label", "mean"))
    assert len(got) == len(want)
    for (batch, decile), w in want.iterrows():
        r = got[(batch, decile)]
        assert r["n"] == w["n"]
        assert r["mean_probability"] == pytest.approx(w["mean_probability"], rel=1e-12)
        assert r["churn_rate"] == pytest.approx(w["churn_rate"], rel=1e-12)
