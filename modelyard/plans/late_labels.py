"""Reports on stored predictions once their labels, or doubts about them, arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.features import bucketize, sigmoid
from modelyard.operators import drift, segments
from modelyard.operators import late_labels as late
from modelyard.operators.calibration import recalibration
from modelyard.operators.comparison import compare_rankings
from modelyard.operators.curves import rounded_score
from modelyard.operators.decay import decay_alarms
from modelyard.operators.registry import current_aliases, latest_records, version_number
from modelyard.plans.monitoring import monitoring_rows
from modelyard.sources.lake import Lake, new_workspace, stored
from modelyard.sources.tables import Tables, stream_table
from modelyard.spec import FEATURES, KEY, LABEL, PREDICTION, PROBABILITY, MonitoringLimits
from modelyard.streaming.label_monitor import LabelMonitor

#: The metrics that are followed from batch to batch.
DECAYING = ("accuracy", "f1", "roc_auc", "average_precision", "max_feature_mean_shift")


def _ready(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(predictions of ready batches with features and labels, state of every batch)."""
    t = Tables(spark, path)
    rows = stored(late.labelled(t.stored_predictions, t.scoring_features, t.label_arrivals))
    state = stored(late.readiness(rows, t.training_profiles))
    return rows.join(state.filter("reason IS NULL").select(*late.BATCH), list(late.BATCH), "left_semi"), state


def label_arrival_backfill(spark: SparkSession, path: str, lake: Lake | None = None) -> DataFrame:
    """Six monitoring rows for every scored batch whose labels are complete, from the stored
    probabilities and decisions.

    The lake keeps what happened: all rows go to ``monitoring_metrics`` first, then batches
    that aren't ready to ``label_backlog`` with their reason, and breached metrics to
    ``monitoring_breaches``.
    """
    lake = lake or Lake(spark, new_workspace(spark))
    ready, state = _ready(spark, path)
    version = ["_model_name", "_model_version"]
    profile = drift.version_profile(Tables(spark, path).training_profiles).withColumnsRenamed(
        {"model_name": "_model_name", "model_version": "_model_version"}
    )
    means = drift.feature_means(ready, [*late.BATCH, *version])
    rows = stored(monitoring_rows(ready, drift.feature_shift(means, profile, version), group=late.BATCH))
    lake.append_history(rows, "monitoring_metrics")
    lake.append_history(state.filter("reason IS NOT NULL"), "label_backlog")
    lake.append_history(rows.filter(~F.col("passed")).select("environment", "batch_id", "metric", "value", "threshold"), "monitoring_breaches")
    return rows


def stream_label_monitoring(spark: SparkSession, path: str, lake: Lake | None = None) -> DataFrame:
    """Monitor every scored batch once, when the stream of late labels completes it, and tell
    which batches still wait for labels or are overdue."""
    t = Tables(spark, path)
    monitor = LabelMonitor(lake or Lake(spark, new_workspace(spark)), t.stored_predictions)
    monitor.start(stream_table(spark, path, "label_arrivals")).awaitTermination()
    monitor.finish()
    return monitor.report()


def fairness_review(spark: SparkSession, path: str) -> DataFrame:
    """How differently senior citizens are flagged, found and wrongly flagged, per batch with
    complete labels: their rate minus that of all others."""
    ready, _ = _ready(spark, path)

    def gap(among=None):
        def rate(senior: int):
            group = F.col("SeniorCitizen") == senior
            return F.avg(F.when(group if among is None else group & among, F.col(PREDICTION)))

        return rate(1) - rate(0)

    return ready.groupBy(F.col("_environment").alias("environment"), F.col("_batch_id").alias("batch_id")).agg(
        F.count_if(F.col("SeniorCitizen") == 1).alias("seniors"),
        F.count_if(F.col("SeniorCitizen") == 0).alias("others"),
        gap().alias("positive_rate_gap"),
        gap(F.col(LABEL) == 1).alias("recall_gap"),
        gap(F.col(LABEL) == 0).alias("false_positive_rate_gap"),
    )


def reproduce_predictions(spark: SparkSession, path: str, tolerance: float = 1e-6) -> DataFrame:
    """Whether each scored batch follows from its recorded run, features and threshold, and
    how many of its predictions used a version that their alias didn't point to."""
    t = Tables(spark, path)
    runs = t.training_runs.select(F.col("run_id").alias("_model_run_id"), "intercept", "weights")
    # Each alias move holds until the next one; of moves at one time the last in order holds.
    order = Window.partitionBy("model_name", "alias").orderBy("moved_ts", version_number("model_version"), "model_run_id")
    targets = t.alias_events.distinct().select(
        F.col("model_name").alias("_model_name"), F.col("alias").alias("_model_alias"),
        F.col("model_version").alias("target_version"), F.col("model_run_id").alias("target_run"),
        F.col("moved_ts").alias("since"), F.lead("moved_ts").over(order).alias("until"),
    )
    rows = late.with_features(t.stored_predictions, t.scoring_features).join(runs, "_model_run_id", "left").alias("p")
    at = F.col("p._scored_ts")
    rows = rows.join(
        targets.alias("t"),
        (F.col("p._model_name") == F.col("t._model_name")) & (F.col("p._model_alias") == F.col("t._model_alias"))
        & (F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until"))),
        "left",
    ).select("p.*", "target_version", "target_run")
    margin = F.col("intercept")
    for i, name in enumerate(FEATURES):
        margin = margin + F.get("weights", F.lit(i)) * F.col(name).cast("double")
    decided = (F.col(PROBABILITY) >= F.col("_decision_threshold")).cast("int")
    # The margin is NULL if the run, its intercept or a weight is missing; features aren't.
    fault = (
        F.when(F.col("feature_rows") != 1, "missing_features")
        .when(margin.isNull(), "unscorable")
        .when((F.abs(sigmoid(margin) - F.col(PROBABILITY)) > tolerance) | (F.col(PREDICTION) != decided), "mismatched")
    )
    on_alias = F.coalesce((F.col("target_version") == F.col("_model_version")) & (F.col("target_run") == F.col("_model_run_id")), F.lit(False))
    faults = ("missing_features", "unscorable", "mismatched")
    return (
        rows.withColumns({"fault": fault, "on_alias": on_alias})
        .groupBy(F.col("_environment").alias("environment"), F.col("_batch_id").alias("batch_id"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in faults],
            F.count_if(~F.col("on_alias")).alias("off_alias"),
            F.count_distinct(F.struct(*late.LINEAGE)).alias("lineages"),
        )
        .withColumn("reproducible", (F.col("missing_features") + F.col("unscorable") + F.col("mismatched") == 0) & (F.col("lineages") == 1))
    )


def challenger_significance(spark: SparkSession, path: str) -> DataFrame:
    """Each registered version against its model's production version, on all rows with complete
    labels: the difference in ROC-AUC, and whether a loss is more than chance."""
    t = Tables(spark, path)
    ready, _ = _ready(spark, path)
    runs = t.training_runs.filter((F.size("weights") == len(FEATURES)) & F.col("intercept").isNotNull() & ~F.exists("weights", lambda w: w.isNull()))
    versions = latest_records(t.model_metrics).join(runs.select(F.col("run_id").alias("model_run_id"), "intercept", "weights"), "model_run_id").select(
        "model_name", "model_version", F.struct("intercept", "weights").alias("model")
    )
    production = current_aliases(t.alias_events).filter("alias = 'production'").select("model_name", "model_version")
    champions = versions.join(production, ["model_name", "model_version"]).select(
        "model_name", F.col("model_version").alias("champion_version"), F.col("model").alias("champion")
    )
    group = ["model_name", "model_version", "champion_version"]
    duels = stored(versions.join(champions, "model_name").filter("model_version <> champion_version"))

    def score(model: str):
        margin = F.col(f"{model}.intercept")
        for i, name in enumerate(FEATURES):
            margin = margin + F.col(f"{model}.weights")[i] * F.col(name).cast("double")
        return rounded_score(sigmoid(margin))

    # One row per registered version: a fixed handful beside the rows they score.
    scored = ready.withColumnRenamed("_model_name", "model_name").join(F.broadcast(duels), "model_name").select(
        *group, score("model").alias("score"), score("champion").alias("champion_score"), LABEL
    )
    compared = compare_rankings(stored(scored), group, "score", "champion_score", LABEL)
    return duels.select(*group).join(compared, group, "left").select(
        *group, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("positives", "negatives")], "delta_roc_auc", "standard_error", "real_loss"
    )


def recalibration_map(spark: SparkSession, path: str) -> DataFrame:
    """How to correct each version's stored probabilities, learnt from batches with complete labels."""
    ready, _ = _ready(spark, path)
    group = {"_environment": "environment", "_model_name": "model_name", "_model_version": "model_version"}
    return recalibration(ready.withColumnsRenamed(group).withColumn("score", rounded_score(PROBABILITY)), list(group.values()), "score", LABEL)


def weak_segments(spark: SparkSession, path: str, least_rows: int = 100) -> DataFrame:
    """Groups of customers, by any combination of traits, in which the stored decisions are right
    less often than monitoring allows for a whole batch."""
    ready, _ = _ready(spark, path)
    traits = ["tenure_bucket", "SeniorCitizen", "is_month_to_month", "is_fiber", "is_echeck", "has_tech_support", "is_paperless"]
    rows = ready.withColumn("tenure_bucket", bucketize("tenure")).withColumnRenamed("_environment", "environment")
    return segments.weak_segments(rows, "environment", traits, F.col(PREDICTION) == F.col(LABEL), least_rows, MonitoringLimits().min_accuracy)


ALARM_KEY = ("environment", "model_name", "metric", "batch_id")


def quality_decay_alarms(spark: SparkSession, path: str, lake: Lake | None = None) -> DataFrame:
    """Follow each monitored metric of a model from batch to batch and raise an alarm when it keeps
    getting worse. New alarms are appended to the lake's ``decay_alarms`` history; one that is
    there already isn't repeated."""
    lake = lake or Lake(spark, new_workspace(spark))
    metric = F.split_part("metric", F.lit(":"), F.lit(1))
    scored = Tables(spark, path).stored_predictions.groupBy(F.col("_environment").alias("environment"), F.col("_batch_id").alias("batch_id")).agg(
        F.max("_scored_ts").alias("scored_ts")
    )
    values = (
        label_arrival_backfill(spark, path, lake)
        .select("environment", "model_name", metric.alias("metric"), "batch_id", F.round("value", 6).alias("value"))
        .filter(F.col("metric").isin(*DECAYING) & F.col("value").isNotNull())
        .join(scored, ["environment", "batch_id"])
    )
    followed = stored(decay_alarms(values, ALARM_KEY[:3], ["scored_ts", "batch_id"], "value", ["max_feature_mean_shift"]))
    alarms = followed.filter("alarm").select(*ALARM_KEY, "scored_ts", "value", "evidence")
    known = lake.read_history("decay_alarms", alarms.schema).select(*ALARM_KEY)
    lake.append_history(stored(alarms.join(known, list(ALARM_KEY), "left_anti").select(*alarms.columns)), "decay_alarms")
    return followed.select(*ALARM_KEY, "seq", "value", "rank_share", "evidence", "alarm")
