"""Model registry state kept as append-only tables: alias events, metrics records and
training runs. Current state is always derived, never updated in place.

"Latest" picks use ``max(struct(order keys..., payload...))`` in a grouped aggregate,
which Spark computes partially on each map task, rather than a window that gathers
a whole group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.spec import ReleaseLimits

GATE_NAMES = ("minimum_roc_auc", "minimum_average_precision", "minimum_f1", "champion_non_regression")


def version_number(c: str | Column) -> Column:
    """A model version compared as an integer (so 10 sorts after 9)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("decimal(38,0)")


def current_aliases(events: DataFrame) -> DataFrame:
    """Current target of each (model, alias): newest moved_ts, then greatest version as an
    integer, then greatest run id."""
    latest = events.groupBy("model_name", "alias").agg(
        F.max(
            F.struct(
                F.col("moved_ts"),
                version_number("model_version").alias("vnum"),
                F.col("model_run_id"),
                F.col("model_version"),
                F.col("approved_by"),
            )
        ).alias("e")
    )
    return latest.select(
        "model_name",
        "alias",
        F.col("e.model_version").alias("model_version"),
        F.col("e.model_run_id").alias("model_run_id"),
        F.col("e.moved_ts").alias("moved_ts"),
        F.col("e.approved_by").alias("approved_by"),
    )


def latest_records(metrics: DataFrame, filter_expr: Column | None = None) -> DataFrame:
    """Newest metrics record per (model, version); ties go to the greater run id."""
    src = metrics if filter_expr is None else metrics.filter(filter_expr)
    cols = [c for c in src.columns if c not in ("model_name", "model_version", "registered_ts", "model_run_id")]
    latest = src.groupBy("model_name", "model_version").agg(
        F.max(F.struct("registered_ts", "model_run_id", *cols)).alias("r")
    )
    return latest.select("model_name", "model_version", "r.*")


def champion_metric(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each model's production version and that version's newest stored test ROC-AUC."""
    models = metrics.select("model_name").union(events.select("model_name")).distinct()
    prod = current_aliases(events).filter(F.col("alias") == "production").select(
        "model_name", F.col("model_version").alias("champion_version")
    )
    recs = latest_records(metrics).select(
        "model_name", F.col("model_version").alias("champion_version"), F.col("test_roc_auc").alias("champion_roc_auc")
    )
    return models.join(prod, "model_name", "left").join(recs, ["model_name", "champion_version"], "left").select(
        "model_name", "champion_version", "champion_roc_auc"
    )


def latest_passing_gate(metrics: DataFrame) -> DataFrame:
    """Newest passing metrics record of every registered version."""
    return latest_records(metrics, F.col("gate_passed")).select(
        "model_name", "model_version", "model_run_id", "training_batch_id", "environment", "test_roc_auc", "registered_ts"
    )


def gate_columns(limits: ReleaseLimits = ReleaseLimits()) -> dict[str, Column]:
    """The four release gates on test metrics; a NULL metric fails its gate."""
    def at_least(c: str, floor: float) -> Column:
        return F.coalesce(F.col(c) >= F.lit(floor), F.lit(False))

    return {
        "minimum_roc_auc": at_least("test_roc_auc", limits.min_roc_auc),
        "minimum_average_precision": at_least("test_average_precision", limits.min_average_precision),
        "minimum_f1": at_least("test_f1", limits.min_f1),
        "champion_non_regression": F.when(F.col("champion_roc_auc").isNull(), F.lit(True)).otherwise(
            F.coalesce(
                F.col("test_roc_auc") >= F.col("champion_roc_auc") - F.lit(limits.max_auc_regression), F.lit(False)
            )
        ),
    }


def apply_gates(candidates: DataFrame, champions: DataFrame, limits: ReleaseLimits = ReleaseLimits()) -> DataFrame:
    """Join each candidate to its model's champion and evaluate the gates."""
    gated = candidates.join(champions.select("model_name", "champion_roc_auc"), "model_name", "left").withColumns(
        gate_columns(limits)
    )
    passed = F.lit(True)
    for g in GATE_NAMES:
        passed = passed & F.col(g)
    return gated.withColumn("gate_passed", passed)


def unregistered_winners(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Training runs that won their batch (have test metrics) and are not registered."""
    return runs.filter(F.col("test_roc_auc").isNotNull()).join(
        metrics.select(F.col("model_run_id").alias("run_id")).distinct(), "run_id", "left_anti"
    )


def release_gates(
    runs: DataFrame, metrics: DataFrame, events: DataFrame, limits: ReleaseLimits = ReleaseLimits()
) -> DataFrame:
    gated = apply_gates(unregistered_winners(runs, metrics), champion_metric(events, metrics), limits)
    return gated.select(
        "run_id",
        "model_name",
        "training_batch_id",
        "test_roc_auc",
        "test_average_precision",
        "test_f1",
        "champion_roc_auc",
        *GATE_NAMES,
        "gate_passed",
    )


def gate_results_json() -> Column:
    return F.to_json(F.struct(*[F.col(g) for g in GATE_NAMES]))


def next_versions(candidates: DataFrame, metrics: DataFrame, order: Sequence[str] = ("started_ts", "run_id")) -> DataFrame:
    """Give candidates consecutive versions after each model's greatest registered one,
    in ``order``. The window holds only unregistered candidates of one model."""
    top = metrics.groupBy("model_name").agg(F.max(version_number("model_version")).alias("_top"))
    w = Window.partitionBy("model_name").orderBy(*order)
    return (
        candidates.join(top, "model_name", "left")
        .withColumn(
            "model_version",
            (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("decimal(38,0)").cast("string"),
        )
        .drop("_top")
    )


def model_metrics_records(
    runs: DataFrame,
    metrics: DataFrame,
    events: DataFrame,
    registered_ts: dt.datetime,
    limits: ReleaseLimits = ReleaseLimits(),
) -> DataFrame:
    """Metrics records of every gated, unregistered winner, pass or fail."""
    gated = apply_gates(unregistered_winners(runs, metrics), champion_metric(events, metrics), limits)
    return next_versions(gated, metrics).select(
        "model_name",
        "model_version",
        F.col("run_id").alias("model_run_id"),
        "training_batch_id",
        F.col("training_batch_id").alias("job_run_id"),
        "environment",
        "validation_roc_auc",
        "test_roc_auc",
        "test_average_precision",
        "test_f1",
        "champion_roc_auc",
        "gate_passed",
        gate_results_json().alias("gate_results"),
        F.lit(registered_ts).cast("timestamp").alias("registered_ts"),
    )


def registration_events(records: DataFrame, events: DataFrame) -> DataFrame:
    """Alias events of the recorded versions that have none in ``events`` yet, at the time of
    their record: candidate always, staging only when gates passed."""
    announced = events.filter(F.col("alias") == "candidate").select("model_name", "model_version")
    base = records.join(announced, ["model_name", "model_version"], "left_anti").select(
        "model_name", "model_version", "model_run_id", "gate_passed", F.lit(None).cast("string").alias("approved_by"),
        F.col("registered_ts").alias("moved_ts"),
    )
    cand = base.withColumn("alias", F.lit("candidate"))
    stag = base.filter("gate_passed").withColumn("alias", F.lit("staging"))
    return cand.unionByName(stag).select(
        "model_name", "alias", "model_version", "model_run_id", "approved_by", "moved_ts"
    )


def production_history(events: DataFrame) -> DataFrame:
    """Production moves per model in time order, repeats of the same version dropped.

    Windows are per model over production events only, a handful per model."""
    prod = events.filter(F.col("alias") == "production").withColumn("_v", version_number("model_version"))
    order = Window.partitionBy("model_name").orderBy("moved_ts", "_v")
    kept = prod.withColumn("_prev", F.lag("model_version").over(order)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("model_version"))
    )
    return kept.select(
        "model_name",
        F.row_number().over(order).alias("seq"),
        "model_version",
        F.lag("model_version").over(order).alias("previous_version"),
        "approved_by",
        "moved_ts",
    )


def version_lineage(metrics: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    recs = latest_records(metrics).select(
        "model_name", "model_version", "model_run_id", "training_batch_id", "gate_passed"
    )
    run_info = runs.select(
        F.col("run_id").alias("model_run_id"),
        "candidate",
        "params",
        F.col("weights").isNotNull().alias("has_weights"),
    )
    ever = events.groupBy("model_name", "model_version").agg(
        F.max(F.col("alias") == "staging").alias("ever_staging"),
        F.max(F.col("alias") == "production").alias("ever_production"),
    )
    now = current_aliases(events).groupBy("model_name", "model_version").agg(
        F.array_sort(F.collect_list("alias")).alias("current_aliases")
    )
    return (
        recs.join(run_info, "model_run_id", "left")
        .join(ever, ["model_name", "model_version"], "left")
        .join(now, ["model_name", "model_version"], "left")
        .select(
            "model_name",
            "model_version",
            "model_run_id",
            "training_batch_id",
            "gate_passed",
            "candidate",
            "params",
            F.coalesce("has_weights", F.lit(False)).alias("has_weights"),
            F.coalesce("ever_staging", F.lit(False)).alias("ever_staging"),
            F.coalesce("ever_production", F.lit(False)).alias("ever_production"),
            F.coalesce("current_aliases", F.array().cast("array<string>")).alias("current_aliases"),
        )
    )


def promotion_checks(
    requests: DataFrame, events: DataFrame, metrics: DataFrame, confirm_token: str = "PROMOTE"
) -> DataFrame:
    """Evaluate promotion requests (model_name, model_version or NULL for staging,
    approved_by, confirm) and give each its outcome and would-be promotion row."""
    aliases = current_aliases(events)
    staging = aliases.filter(F.col("alias") == "staging").select(
        "model_name", F.col("model_version").alias("staging_version")
    )
    production = aliases.filter(F.col("alias") == "production").select(
        "model_name", F.col("model_version").alias("previous_version")
    )
    passing = latest_passing_gate(metrics).select(
        "model_name",
        F.col("model_version").alias("promoted_version"),
        F.col("model_run_id").alias("passing_run_id"),
        F.col("training_batch_id").alias("passing_batch_id"),
        F.col("environment").alias("passing_environment"),
    )
    req = requests.join(staging, "model_name", "left").withColumn(
        "promoted_version", F.coalesce("model_version", "staging_version")
    )
    checked = req.join(passing, ["model_name", "promoted_version"], "left").join(production, "model_name", "left")
    reason = (
        F.when(F.col("approved_by").isNull() | (F.trim("approved_by") == ""), F.lit("approved_by is required"))
        .when(F.coalesce(F.col("confirm") != F.lit(confirm_token), F.lit(True)), F.lit("confirm token mismatch"))
        .when(F.col("staging_version").isNull(), F.lit("model has no staging version"))
        .when(F.col("promoted_version") != F.col("staging_version"), F.lit("version is not the staging version"))
        .when(F.col("passing_run_id").isNull(), F.lit("no passing release gate record"))
    )
    return checked.withColumn("refused_reason", reason)


def promotion_rows(checked: DataFrame, promoted_ts: dt.datetime) -> DataFrame:
    return checked.filter(F.col("refused_reason").isNull()).select(
        "model_name",
        "promoted_version",
        "previous_version",
        "approved_by",
        F.col("passing_environment").alias("environment"),
        F.col("passing_run_id").alias("model_run_id"),
        F.col("passing_batch_id").alias("training_batch_id"),
        F.lit(promoted_ts).cast("timestamp").alias("promoted_ts"),
    )


def promotion_events(promotions: DataFrame) -> DataFrame:
    """The production alias events that carry each promotion (one write per promotion)."""
    return promotions.select(
        "model_name",
        F.lit("production").alias("alias"),
        F.col("promoted_version").alias("model_version"),
        "model_run_id",
        "approved_by",
        F.col("promoted_ts").alias("moved_ts"),
    )
