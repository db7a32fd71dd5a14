"""Which stored versions are still needed: by a prediction, an alias or as the newest one."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.registry import current_aliases, version_number

VERSION = ("kind", "environment", "name", "version")


def stored_versions(features: DataFrame, models: DataFrame) -> DataFrame:
    """(kind, environment, name, version) of each feature batch version and registered model."""
    gold = features.select(F.lit("gold").alias("kind"), "environment", F.col("batch_id").alias("name"), F.col("gold_version").cast("string").alias("version"))
    model = models.select(F.lit("model").alias("kind"), F.lit(None).cast("string").alias("environment"), F.col("model_name").alias("name"), F.col("model_version").alias("version"))
    return gold.union(model).distinct()


def needed_versions(versions: DataFrame, predictions: DataFrame, events: DataFrame) -> DataFrame:
    """``versions`` with the reasons to keep each: ``used_by_predictions``, ``used_by_alias``,
    ``newest`` of its batch or model, and ``kept`` if any holds.

    The predictions are reduced to the few versions they name before anything is joined.
    """
    used = stored_versions(
        predictions.select(F.col("_environment").alias("environment"), F.col("_batch_id").alias("batch_id"), F.col("_gold_version").alias("gold_version")),
        predictions.select(F.col("_model_name").alias("model_name"), F.col("_model_version").alias("model_version")),
    )
    aliased = current_aliases(events).select(
        F.lit("model").alias("kind"), F.lit(None).cast("string").alias("environment"), F.col("model_name").alias("name"), F.col("model_version").alias("version")
    ).distinct()
    newest = versions.groupBy("kind", "environment", "name").agg(F.max(version_number("version")).alias("top"))
    v, u, a, n = versions.alias("v"), used.alias("u"), aliased.alias("a"), newest.alias("n")

    def on(other: str, columns: tuple[str, ...] = VERSION) -> Column:
        """Equal keys; models have no environment."""
        return reduce(and_, [F.col(f"v.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in columns])

    reasons = {
        "used_by_predictions": F.col("u.kind").isNotNull(),
        "used_by_alias": F.col("a.kind").isNotNull(),
        "newest": F.coalesce(version_number("v.version") == F.col("n.top"), F.lit(False)),
    }
    return (
        v.join(u, on("u"), "left").join(a, on("a"), "left").join(n, on("n", VERSION[:3]), "left")
        .select(*[f"v.{c}" for c in VERSION], *[r.alias(name) for name, r in reasons.items()])
        .withColumn("kept", F.col("used_by_predictions") | F.col("used_by_alias") | F.col("newest"))
    )
