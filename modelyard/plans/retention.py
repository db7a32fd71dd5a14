"""Delete stored feature batches and saved models that nothing needs any more."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators.retention import VERSION, needed_versions, stored_versions
from modelyard.sources.lake import Lake, stored, temporary_tables
from modelyard.sources.versions import VersionedTable

FEATURE_KEYS = ("environment", "batch_id", "gold_version")
MODEL_KEYS = ("model_name", "model_version")
LEASES = "job_id string, kind string, environment string, name string, version string, until timestamp"


def feature_store(spark: SparkSession, root: str, schema: StructType) -> VersionedTable:
    """Feature batches by version."""
    return VersionedTable(spark, f"{root}/features", FEATURE_KEYS, schema)


def model_store(spark: SparkSession, root: str, schema: StructType) -> VersionedTable:
    """Models by name and version, as rows of coefficients."""
    return VersionedTable(spark, f"{root}/models", MODEL_KEYS, schema)


@contextmanager
def in_use(lake: Lake, job_id: str, versions: DataFrame, hours: float = 24) -> Iterator[None]:
    """A block during which ``versions`` (kind, environment, name, version) aren't deleted. If
    the job dies, they are released after ``hours``."""

    def lease(until: dt.datetime) -> None:
        lake.append_history(held.select(F.lit(job_id).alias("job_id"), *VERSION, F.lit(until).cast("timestamp").alias("until")), "leases")

    held = stored(versions.select(*VERSION).distinct())
    now = dt.datetime.now(dt.timezone.utc)
    lease(now + dt.timedelta(hours=hours))
    try:
        yield
    finally:
        lease(now)


def _leased(lake: Lake, now: dt.datetime) -> DataFrame:
    """Versions that a running job still reads: each job's earliest end of a lease counts."""
    ends = lake.read_history("leases", StructType.fromDDL(LEASES)).groupBy("job_id", *VERSION).agg(F.min("until").alias("until"))
    return ends.filter(F.col("until") > F.lit(now)).select(*VERSION).distinct()


def retire_versions(
    lake: Lake, features: VersionedTable, models: VersionedTable, predictions: DataFrame, events: DataFrame, now: dt.datetime | None = None,
) -> DataFrame:
    """Retire all versions that no prediction and no alias uses, that aren't the newest of their
    batch or model and that no running job holds (:func:`in_use`). Returns the decision on every
    version there was, which is first appended to the lake's ``retention`` history.

    Histories are read, never changed. A run that stops midway has lost no version it meant to
    keep; the next one goes on.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    run = F.lit(now).cast("timestamp")
    with temporary_tables(lake.spark):
        decided = stored(needed_versions(stored_versions(features.versions(), models.versions()), predictions, events))
        lake.append_history(decided.withColumn("decided_ts", run), "retention")
        held, d = _leased(lake, now).alias("h"), decided.filter(~F.col("kept")).alias("d")
        same = [F.col(f"d.{c}").eqNullSafe(F.col(f"h.{c}")) for c in VERSION]
        gone = stored(d.join(held, same, "left_anti"))
        features.retire(gone.filter("kind = 'gold'").select("environment", F.col("name").alias("batch_id"), F.col("version").cast("bigint").alias("gold_version")))
        models.retire(gone.filter("kind = 'model'").select(F.col("name").alias("model_name"), F.col("version").alias("model_version")))
    return lake.read_history("retention").filter(F.col("decided_ts") == run).drop("decided_ts")
