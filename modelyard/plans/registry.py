"""Registry reports over the alias, metrics and training-run histories, each a function
of (spark, tables_path)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import registry as R
from modelyard.sources.tables import Tables
from modelyard.spec import PROMOTE_TOKEN


def current_aliases(spark: SparkSession, path: str) -> DataFrame:
    """The version and run each (model, alias) points to now."""
    return R.current_aliases(Tables(spark, path).alias_events)


def champion_metric(spark: SparkSession, path: str) -> DataFrame:
    """Each model's production version and its stored test ROC-AUC."""
    t = Tables(spark, path)
    return R.champion_metric(t.alias_events, t.model_metrics)


def latest_passing_gate(spark: SparkSession, path: str) -> DataFrame:
    """Newest passing metrics record per registered version."""
    return R.latest_passing_gate(Tables(spark, path).model_metrics)


def release_gates(spark: SparkSession, path: str) -> DataFrame:
    """Release gates of every trained, unregistered winner."""
    t = Tables(spark, path)
    return R.release_gates(t.training_runs, t.model_metrics, t.alias_events)


def model_metrics_record(spark: SparkSession, path: str, registered_ts: dt.datetime | None = None) -> DataFrame:
    """Metrics records that register every gated, unregistered winner."""
    t = Tables(spark, path)
    ts = registered_ts or dt.datetime.now(dt.timezone.utc)
    return R.model_metrics_records(t.training_runs, t.model_metrics, t.alias_events, ts)


def production_history(spark: SparkSession, path: str) -> DataFrame:
    """Production promotions per model in time order."""
    return R.production_history(Tables(spark, path).alias_events)


def version_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Each registered version's run, algorithm, parameters, gate and aliases."""
    t = Tables(spark, path)
    return R.version_lineage(t.model_metrics, t.training_runs, t.alias_events)


def promote_model(
    spark: SparkSession,
    path: str,
    approved_by: str = "release-check",
    confirm: str = PROMOTE_TOKEN,
    promoted_ts: dt.datetime | None = None,
) -> DataFrame:
    """Promotion rows for a request on every model with a staging alias (version =
    staging). Refused requests give no row; :func:`promotion_outcomes` says why."""
    checked = promotion_outcomes(spark, path, approved_by, confirm)
    return R.promotion_rows(checked, promoted_ts or dt.datetime.now(dt.timezone.utc))


def promotion_outcomes(spark: SparkSession, path: str, approved_by: str, confirm: str) -> DataFrame:
    t = Tables(spark, path)
    requests = (
        R.current_aliases(t.alias_events)
        .filter(F.col("alias") == "staging")
        .select(
            "model_name",
            F.lit(None).cast("string").alias("model_version"),
            F.lit(approved_by).cast("string").alias("approved_by"),
            F.lit(confirm).cast("string").alias("confirm"),
        )
    )
    return R.promotion_checks(requests, t.alias_events, t.model_metrics)
