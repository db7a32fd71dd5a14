"""Scoring and quality reports over scored batches, each a function of (spark, tables_path).

Scoring resolves the model version once from the alias history and reads its
coefficients (one row) from the training runs; the probability is then a column
expression over the Gold features, so scoring is a narrow, code-generated projection.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.features import logistic_probability
from modelyard.operators import curves
from modelyard.operators.curation import Curation
from modelyard.operators.models import with_probability
from modelyard.operators.registry import current_aliases, latest_records
from modelyard.sources.tables import Tables
from modelyard.spec import FEATURES, KEY, LABEL, MODEL_ALIASES, PREDICTION, PROBABILITY, model_name_for

PREDICTION_COLUMNS = (
    KEY,
    PROBABILITY,
    PREDICTION,
    LABEL,
    "_scored_ts",
    "_batch_id",
    "_job_run_id",
    "_environment",
    "_model_name",
    "_model_alias",
    "_model_version",
    "_model_run_id",
    "_gold_version",
    "_decision_threshold",
)

# Thresholds of the decision sweep: 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = tuple(k / 20 for k in range(1, 20))


class ScoringError(RuntimeError):
    """The model cannot be resolved or has no usable coefficients."""


def validate_scoring(model_name: str, alias: str, threshold: float) -> None:
    if not isinstance(model_name, str) or not re.fullmatch(r"[^.]+\.[^.]+\.[^.]+", model_name):
        raise ValueError(f"model_name must have exactly two dots: {model_name!r}")
    if alias not in MODEL_ALIASES:
        raise ValueError(f"alias must be one of {MODEL_ALIASES}: {alias!r}")
    if not (isinstance(threshold, (int, float)) and 0.0 < float(threshold) < 1.0):
        raise ValueError(f"decision threshold must be strictly between 0 and 1: {threshold!r}")


def resolve_alias(events: DataFrame, model_name: str, alias: str):
    """(model_version, model_run_id) the alias points to now; one row."""
    rows = (
        current_aliases(events)
        .filter((F.col("model_name") == model_name) & (F.col("alias") == alias))
        .select("model_version", "model_run_id")
        .collect()
    )
    if not rows:
        raise ScoringError(f"{model_name} has no {alias!r} alias")
    return rows[0]["model_version"], rows[0]["model_run_id"]


def coefficients_of(runs: DataFrame, run_id: str):
    """(intercept, weights) of one run, or None when the run has no logistic weights."""
    rows = runs.filter(F.col("run_id") == run_id).select("intercept", "weights").collect()
    if not rows or rows[0]["weights"] is None or rows[0]["intercept"] is None:
        return None
    return rows[0]["intercept"], list(rows[0]["weights"])


def score(
    gold: DataFrame,
    model,
    *,
    environment: str,
    model_name: str,
    alias: str,
    model_version: str,
    model_run_id: str,
    threshold: float = 0.5,
    gold_version: int = 0,
    scored_ts: dt.datetime | None = None,
    features=FEATURES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Predictions with full lineage for Gold rows of any number of batches. ``model`` is a
    fitted tree model or (intercept, weights), None if the run has neither; ``keep`` carries extra Gold columns through (after the lineage) so reports need no join back."""
    if model is None:
        raise ScoringError(f"{model_name} version {model_version} (run {model_run_id}) has no model to score with")
    scored_ts = scored_ts or dt.datetime.now(dt.timezone.utc)
    return with_probability(gold, model, features).select(
        KEY,
        PROBABILITY,
        curves.decide(PROBABILITY, threshold).alias(PREDICTION),
        LABEL,
        F.lit(scored_ts).cast("timestamp").alias("_scored_ts"),
        "_batch_id",
        "_job_run_id",
        F.lit(environment).alias("_environment"),
        F.lit(model_name).alias("_model_name"),
        F.lit(alias).alias("_model_alias"),
        F.lit(model_version).alias("_model_version"),
        F.lit(model_run_id).alias("_model_run_id"),
        F.lit(gold_version).cast("bigint").alias("_gold_version"),
        F.lit(float(threshold)).alias("_decision_threshold"),
        *keep,
    )


def scored_scoring_batches(
    spark: SparkSession,
    path: str,
    environment: str = "prod",
    model_name: str | None = None,
    alias: str = "production",
    threshold: float = 0.5,
    scored_ts: dt.datetime | None = None,
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, Curation]:
    """Score every accepted scoring Gold batch of an environment (pure, no writes)."""
    model_name = model_name or model_name_for(environment)
    validate_scoring(model_name, alias, threshold)
    t = Tables(spark, path)
    cur = Curation(t.landed_files, t.customer_rows, t.ingestion_ledger).only(environment, "scoring")
    version, run_id = resolve_alias(t.alias_events, model_name, alias)
    coeffs = coefficients_of(t.training_runs, run_id)
    preds = score(
        cur.gold,
        coeffs,
        environment=environment,
        model_name=model_name,
        alias=alias,
        model_version=version,
        model_run_id=run_id,
        threshold=threshold,
        scored_ts=scored_ts,
        keep=keep,
    )
    return preds, cur


def scoring_version(spark: SparkSession, path: str, environment: str = "prod", model_name: str | None = None,
                    alias: str = "production") -> tuple[str, str, str]:
    """(model_name, model_version, model_run_id) that scoring of an environment uses."""
    model_name = model_name or model_name_for(environment)
    version, run_id = resolve_alias(Tables(spark, path).alias_events, model_name, alias)
    return model_name, version, run_id


def score_batch(
    spark: SparkSession, path: str, environment: str = "prod", model_name: str | None = None,
    alias: str = "production", threshold: float = 0.5,
) -> DataFrame:
    """Predictions for every accepted scoring batch of an environment, with lineage."""
    return scored_scoring_batches(spark, path, environment, model_name, alias, threshold)[0]


def top_risk_customers(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The k customers most likely to churn per scored batch (ties by customerID)."""
    from pyspark.sql import Window

    preds = score_batch(spark, path)
    w = Window.partitionBy("_batch_id").orderBy(F.desc(curves.rounded_score(PROBABILITY)), F.col(KEY))
    return (
        preds.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("_batch_id", "rank", KEY, PROBABILITY, LABEL)
    )


def confusion_counts(spark: SparkSession, path: str) -> DataFrame:
    """Decision counts against labels per scored batch."""
    return curves.confusion_counts(score_batch(spark, path), ["_batch_id"], PREDICTION, LABEL)


def threshold_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Accuracy, positive rate, precision, recall and F1 per scored batch."""
    return curves.threshold_metrics(confusion_counts(spark, path), ["_batch_id"])


def _ranking(spark: SparkSession, path: str) -> DataFrame:
    return curves.ranking_metrics(score_batch(spark, path), ["_batch_id"], PROBABILITY, LABEL)


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    """Exact ROC-AUC per scored batch, ties counting half."""
    return _ranking(spark, path).select("_batch_id", "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, path: str) -> DataFrame:
    """Step-sum average precision per scored batch."""
    return _ranking(spark, path).select("_batch_id", "average_precision")


def pr_auc(spark: SparkSession, path: str) -> DataFrame:
    """Trapezoid precision-recall area per scored batch."""
    return _ranking(spark, path).select("_batch_id", "pr_auc")


def approx_roc_auc(spark: SparkSession, path: str) -> DataFrame:
    """ROC-AUC per scored batch within 0.002, from a fixed-size score histogram."""
    return curves.approx_roc_auc(score_batch(spark, path), ["_batch_id"], PROBABILITY, LABEL)


def threshold_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Counts and quality at thresholds 0.05..0.95 per scored batch."""
    return curves.threshold_sweep(score_batch(spark, path), ["_batch_id"], PROBABILITY, LABEL, SWEEP_THRESHOLDS)


def calibration_by_decile(spark: SparkSession, path: str) -> DataFrame:
    """Mean predicted probability against observed churn rate per probability decile of
    every scored batch: whether scores can be read as probabilities."""
    return curves.calibration(score_batch(spark, path), ["_batch_id"], PROBABILITY, LABEL).select(
        "_batch_id", "decile", "n", "mean_probability", "churn_rate"
    )


def segment_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Quality per (scored batch, tenure bucket)."""
    seg, _ = scored_scoring_batches(spark, path, keep=("tenure_bucket",))
    group = ["_batch_id", "tenure_bucket"]
    basic = seg.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(LABEL).alias("churn_rate"),
        F.avg(PROBABILITY).alias("mean_probability"),
    )
    auc = curves.ranking_metrics(seg, group, PROBABILITY, LABEL).select(*group, "roc_auc")
    return basic.join(auc, group, "left").select(*group, "n", "churn_rate", "mean_probability", "roc_auc")


def _versions_scored(gold: DataFrame, versions: list[tuple[str, str, float, list]], threshold: float = 0.5) -> DataFrame:
    """Score every row with every listed version by generating one (version, probability)
    per row from literal coefficients, instead of joining rows to versions. The number
    of versions is the number of registered models, a handful; the generated rows feed
    a partial aggregate in the same stage."""
    if not versions:
        return gold.select(
            "_batch_id",
            LABEL,
            F.lit(None).cast("string").alias("model_version"),
            F.lit(None).cast("string").alias("model_run_id"),
            F.lit(None).cast("double").alias(PROBABILITY),
            F.lit(None).cast("int").alias(PREDICTION),
        ).filter(F.lit(False))
    probs = F.array(
        *[
            F.struct(
                F.lit(v).alias("model_version"),
                F.lit(r).alias("model_run_id"),
                logistic_probability(b, w, FEATURES).alias(PROBABILITY),
            )
            for v, r, b, w in versions
        ]
    )
    return gold.select("_batch_id", LABEL, F.inline(probs)).withColumn(PREDICTION, curves.decide(PROBABILITY, threshold))


def version_backtest(spark: SparkSession, path: str, model_name: str = "ml_prod.churn.churn_classifier") -> DataFrame:
    """Every registered version with coefficients scored on all pooled prod scoring Gold
    rows, side by side."""
    t = Tables(spark, path)
    cur = Curation(t.landed_files, t.customer_rows, t.ingestion_ledger).only("prod", "scoring")
    recs = latest_records(t.model_metrics).filter(F.col("model_name") == model_name)
    coeff_rows = (
        recs.join(t.training_runs.select(F.col("run_id").alias("model_run_id"), "intercept", "weights"), "model_run_id")
        .filter(F.col("weights").isNotNull() & F.col("intercept").isNotNull())
        .select("model_version", "model_run_id", "intercept", "weights", "test_roc_auc")
        .collect()
    )
    versions = [(r["model_version"], r["model_run_id"], r["intercept"], list(r["weights"])) for r in coeff_rows]
    recorded = spark.createDataFrame(
        [(r["model_version"], r["test_roc_auc"]) for r in coeff_rows], "model_version string, test_roc_auc double"
    )
    scored = _versions_scored(cur.gold, versions)
    group = ["model_version", "model_run_id"]
    ranks = curves.ranking_metrics(scored, group, PROBABILITY, LABEL)
    f1 = curves.threshold_metrics(curves.confusion_counts(scored, group, PREDICTION, LABEL), group)
    n = scored.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    listed = spark.createDataFrame(
        [(r["model_version"], r["model_run_id"]) for r in coeff_rows], "model_version string, model_run_id string"
    )
    return (
        listed.join(n, group, "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
        .join(ranks, group, "left")
        .join(f1.select(*group, "f1"), group, "left")
        .join(recorded, "model_version", "left")
        .select("model_version", "model_run_id", "n", "roc_auc", "pr_auc", "f1", "test_roc_auc")
    )


def champion_challenger_comparison(
    spark: SparkSession, path: str, model_name: str = "ml_prod.churn.churn_classifier",
    environment: str = "prod",
) -> DataFrame:
    """Production (champion) against staging (challenger) on each scoring batch."""
    t = Tables(spark, path)
    cur = Curation(t.landed_files, t.customer_rows, t.ingestion_ledger).only(environment, "scoring")
    champ_v, champ_run = resolve_alias(t.alias_events, model_name, "production")
    chall_v, chall_run = resolve_alias(t.alias_events, model_name, "staging")
    gold = cur.gold
    versions = []
    for role, v, run in (("champion", champ_v, champ_run), ("challenger", chall_v, chall_run)):
        c = coefficients_of(t.training_runs, run)
        if c is not None:
            versions.append((role, run, c[0], c[1]))
    scored = _versions_scored(gold, versions).withColumnRenamed("model_version", "role")
    group = ["_batch_id", "role"]
    ranks = curves.ranking_metrics(scored, group, PROBABILITY, LABEL).select(*group, "roc_auc")
    f1 = curves.threshold_metrics(curves.confusion_counts(scored, group, PREDICTION, LABEL), group).select(*group, "f1")
    per = ranks.join(f1, group, "full").groupBy("_batch_id").agg(
        F.max(F.when(F.col("role") == "champion", F.col("roc_auc"))).alias("champion_roc_auc"),
        F.max(F.when(F.col("role") == "challenger", F.col("roc_auc"))).alias("challenger_roc_auc"),
        F.max(F.when(F.col("role") == "champion", F.col("f1"))).alias("champion_f1"),
        F.max(F.when(F.col("role") == "challenger", F.col("f1"))).alias("challenger_f1"),
    )
    batches = gold.select("_batch_id").distinct()
    return batches.join(per, "_batch_id", "left").select(
        "_batch_id",
        F.lit(champ_v).alias("champion_version"),
        F.lit(chall_v).alias("challenger_version"),
        "champion_roc_auc",
        "challenger_roc_auc",
        "champion_f1",
        "challenger_f1",
        (F.col("challenger_roc_auc") - F.col("champion_roc_auc")).alias("delta_roc_auc"),
    )
