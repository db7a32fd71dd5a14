"""Compare scored batches with the training data in their whole distribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import distribution as D
from modelyard.operators.curation import Curation
from modelyard.sources.lake import Lake, new_workspace
from modelyard.sources.tables import Tables
from modelyard.spec import FEATURES

REFERENCE = ("environment", "segment", "feature")
BATCH = ("environment", "batch_id", "gold_version")


def record_training_distributions(lake: Lake, training: DataFrame, now: dt.datetime | None = None) -> None:
    """Append a summary of each training batch (environment, batch_id, features) to the
    ``training_distributions`` history, to stay with the training profiles."""
    parts = D.summaries(D.with_segments(training), ["environment", "batch_id", "segment"])
    now = now or dt.datetime.now(dt.timezone.utc)
    lake.append_history(parts.withColumn("summarised_ts", F.lit(now).cast("timestamp")), "training_distributions")


def check_distributions(lake: Lake, features: DataFrame) -> DataFrame:
    """Per batch version, segment and feature: how far ``features`` lie from the training data of
    their environment. Reads the recorded summaries, not the training rows; of a batch that was
    summarised again the newest counts."""
    recorded = lake.read_history("training_distributions")
    newest = recorded.groupBy("environment", "batch_id", "segment", "feature").agg(
        F.max(F.struct("summarised_ts", "summarised_rows", "quantiles")).alias("s")
    ).select("environment", "segment", "feature", "s.summarised_rows", "s.quantiles")
    scored = D.with_segments(features.distinct())
    current = D.summaries(scored, [*BATCH, "segment"]).withColumnRenamed("summarised_rows", "scored_rows")
    return D.distances(current, D.merged(newest, REFERENCE), REFERENCE).select(*BATCH, "segment", "feature", "scored_rows", "distance")


def training_rows(spark: SparkSession, path: str) -> DataFrame:
    """The feature rows of all accepted training batches, by environment."""
    t = Tables(spark, path)
    features = Curation(t.landed_files, t.customer_rows, t.ingestion_ledger).only(input_role="training").features
    batches = t.ingestion_ledger.filter("input_role = 'training'").select("environment", "batch_id").distinct()
    return features.withColumnRenamed("_batch_id", "batch_id").join(batches, "batch_id").select("environment", "batch_id", *FEATURES)


def distribution_drift(spark: SparkSession, path: str, lake: Lake | None = None) -> DataFrame:
    """The greatest difference between the distributions of each stored scoring batch and of the
    training data, per tenure bucket and feature. Finds features whose spread changed while the
    mean stayed."""
    lake = lake or Lake(spark, new_workspace(spark))
    if not lake.has_history("training_distributions"):
        record_training_distributions(lake, training_rows(spark, path))
    return check_distributions(lake, Tables(spark, path).scoring_features)
