"""Labels that arrive after scoring, joined to the predictions that were stored then.

Stored predictions stay as they are. A scored batch is ready once each of its predictions
has a label and exactly one feature row, and the batch comes from one scoring run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.normalize import strip_spaces
from modelyard.operators.drift import version_profile
from modelyard.spec import FEATURES, KEY, LABEL

BATCH = ("_environment", "_batch_id")
LINEAGE = (
    "_job_run_id", "_model_name", "_model_alias", "_model_version", "_model_run_id", "_gold_version", "_decision_threshold",
)


def readable_label(text: str) -> Column:
    """1 for yes and 0 for no, whatever their case and outer spaces; else NULL."""
    word = F.lower(strip_spaces(text))
    return F.when(word == "yes", 1).when(word == "no", 0)


def newest_labels(arrivals: DataFrame) -> DataFrame:
    """The latest readable label of each customer and batch; at equal times, yes wins."""
    return (
        arrivals.select("environment", "batch_id", KEY, "arrived_ts", readable_label("Churn").alias(LABEL))
        .filter(F.col(LABEL).isNotNull())
        .groupBy(F.col("environment").alias("_environment"), F.col("batch_id").alias("_batch_id"), KEY)
        .agg(F.max(F.struct("arrived_ts", LABEL))[LABEL].alias(LABEL))
    )


def with_features(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Each distinct prediction with the features it was scored on, and in ``feature_rows``
    how many different rows claim to hold them."""
    rows = (
        features.distinct()
        .groupBy(F.col("environment").alias("_environment"), F.col("batch_id").alias("_batch_id"), KEY, F.col("gold_version").alias("_gold_version"))
        .agg(F.count(F.lit(1)).alias("feature_rows"), F.max(F.struct(*FEATURES)).alias("f"))
    )
    return (
        predictions.distinct()
        .join(rows, [*BATCH, KEY, "_gold_version"], "left")
        .select(*predictions.columns, F.coalesce("feature_rows", F.lit(0)).alias("feature_rows"), "f.*")
    )


def labelled(predictions: DataFrame, features: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Predictions with features and, where one has arrived, their label."""
    return with_features(predictions, features).join(newest_labels(arrivals), [*BATCH, KEY], "left")


def readiness(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per scored batch: ``reason`` tells why it can't be monitored yet, NULL if it can."""
    complete = (
        version_profile(profiles).filter("complete")
        .select(F.col("model_name").alias("_model_name"), F.col("model_version").alias("_model_version")).distinct()
        .withColumn("profiled", F.lit(True))
    )
    batches = rows.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct(KEY).alias("customers"),
        F.count_distinct(F.struct(*LINEAGE)).alias("lineages"),
        F.count(LABEL).alias("labels"),
        F.count_if(F.col("feature_rows") == 1).alias("matched"),
        F.max("_model_name").alias("_model_name"),
        F.max("_model_version").alias("_model_version"),
    )
    return batches.join(complete, ["_model_name", "_model_version"], "left").select(
        *BATCH,
        F.when(F.col("lineages") != 1, "rows of several scoring runs")
        .when(F.col("customers") != F.col("predictions"), "repeated customers")
        .when(F.col("matched") != F.col("predictions"), "predictions without exactly one feature row")
        .when(F.col("labels") != F.col("predictions"), "labels still missing")
        .when(F.col("profiled").isNull(), "no complete training profile")
        .alias("reason"),
    )
