"""Jobs that write: ingest, Silver, Gold, retraining, scoring, monitoring, promotion,
and the scheduled weekly and daily compositions.

Every job works on a :class:`~modelyard.sources.lake.Lake`. Batch layers are written
as new versions (never in place) and history tables are appended; data is written
before the ledger or alias rows that point to it, so a job stopped at any point can be
rerun with the same batch id. Parameters are validated before any data is read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.operators import contract as C
from modelyard.operators import drift, registry as R
from modelyard.operators.curation import GOLD_COLUMNS, Curation, gold_features
from modelyard.operators.curves import decide
from modelyard.operators.ledger import (
    LEDGER_COLUMNS, batch_attributes, ledger_entries, new_files_for, not_yet_recorded,
)
from modelyard.operators.models import with_probability
from modelyard.operators.training import feature_profile
from modelyard.plans import monitoring as M
from modelyard.plans.scoring import ScoringError, coefficients_of, resolve_alias, score, validate_scoring
from modelyard.plans.training import fit_candidates, tracking_rows
from modelyard.sources.landing import file_header_check
from modelyard.sources.lake import Lake, stored, temporary_tables, validate_batch_id
from modelyard.sources.versions import VersionedTable
from modelyard.spec import (
    ENVIRONMENTS, FEATURES, INPUT_ROLES, KEY, PREDICTION, PROBABILITY, PROMOTE_TOKEN, REQUIRED_RAW_COLUMNS, MonitoringLimits,
    ReleaseLimits, TrainingConfig, alias_for,
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_modified_ts", T.TimestampType()),
        T.StructField("source_size", T.LongType()),
        T.StructField("environment", T.StringType()),
        T.StructField("input_role", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("job_run_id", T.StringType()),
        T.StructField("ingested_ts", T.TimestampType()),
    ]
)


class StageFailed(RuntimeError):
    """A job stage failed; ``stage`` names it and the message gives the reason."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"{stage} failed: {reason}")
        self.stage = stage
        self.reason = reason


class GateFailure(RuntimeError):
    """A new model version was recorded but did not pass its release gates."""


class PromotionRefused(ValueError):
    """A promotion request was refused before anything was written."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def validate_ingest(environment: str, input_role: str, batch_id: str) -> None:
    validate_batch_id(batch_id)
    if environment not in ENVIRONMENTS:
        raise ValueError(f"environment must be one of {ENVIRONMENTS}: {environment!r}")
    if input_role not in INPUT_ROLES:
        raise ValueError(f"input_role must be one of {INPUT_ROLES}: {input_role!r}")


def validate_model_name(model_name: str) -> None:
    if not isinstance(model_name, str) or model_name.count(".") != 2 or any(p == "" for p in model_name.split(".")):
        raise ValueError(f"model_name must have exactly two dots: {model_name!r}")


# -- ingest -----------------------------------------------------------------------------


@dataclass
class IngestResult:
    batch_id: str
    version: int
    bronze: DataFrame
    files: int
    ledger_rows_added: int


def ingest_bronze(
    lake: Lake,
    landed: DataFrame,
    rows: DataFrame,
    environment: str,
    input_role: str,
    batch_id: str,
    job_run_id: str | None = None,
    now: dt.datetime | None = None,
) -> IngestResult:
    """Ingest every file version of (environment, role) that no other batch consumed as
    Bronze batch ``batch_id``, then record the consumed versions in the ledger.

    A rerun with the same batch id rereads its own files plus any new ones, writes a new
    Bronze version and appends only ledger rows not yet recorded under the batch."""
    validate_ingest(environment, input_role, batch_id)
    job_run_id = job_run_id or batch_id
    now = now or _now()
    ledger = lake.read_history("ingestion_ledger", LEDGER_SCHEMA)
    new = new_files_for(landed, rows, ledger, environment, input_role, batch_id)
    checks = file_header_check(landed).select("file_id", "missing_columns")
    # Lines are counted once, for the list of new files. The list is kept with the batch, and
    # everything after reads it, also once the ledger it came from is appended to.
    with temporary_tables(lake.spark):
        manifest = stored(new.join(checks, "file_id", "inner").select(
            "file_id", "file_path", "modified_ts", "size_bytes", "header", "missing_columns", "line_count"
        ))
        summary = manifest.agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("lines"),
            F.count_if(F.size(F.array_remove("missing_columns", "Churn")) > 0).alias("bad_headers"),
        ).collect()[0]
        if summary["bad_headers"]:
            raise StageFailed("ingest", f"{summary['bad_headers']} new file(s) lack a required column in their header")
        if summary["lines"] == 0:
            raise StageFailed("ingest", f"no new {environment}/{input_role} file with data lines")
        lake.write_batch(manifest.withColumn("batch_id", F.lit(batch_id)), "bronze_manifest", environment, batch_id)
    manifest, _ = lake.read_batch("bronze_manifest", environment, batch_id)
    bronze = rows.join(manifest.select("file_id", "file_path"), "file_id", "inner").select(
        *REQUIRED_RAW_COLUMNS,
        F.lit(batch_id).alias("_batch_id"),
        F.lit(job_run_id).alias("_job_run_id"),
        F.lit(now).cast("timestamp").alias("_ingest_ts"),
        F.col("file_path").alias("_source_file"),
        F.col("file_id").alias("_file_id"),
    )
    version = lake.write_batch(bronze, "bronze", environment, batch_id)
    entries = ledger_entries(manifest, environment, input_role, batch_id, job_run_id, now)
    fresh = _materialize(lake, not_yet_recorded(entries, ledger), "ledger_pending", environment, batch_id)
    added = fresh.count()
    if added:
        lake.append_history(fresh.select(*LEDGER_COLUMNS), "ingestion_ledger")
    written, _ = lake.read_batch("bronze", environment, batch_id, version)
    return IngestResult(batch_id, version, written.drop("_file_id"), int(summary["files"]), int(added))


def _materialize(lake: Lake, df: DataFrame, layer: str, environment: str, batch_id: str) -> DataFrame:
    """Write a small derived table next to the batch and read it back, cutting its
    lineage before the table it was derived from is appended to."""
    version = lake.write_batch(df, layer, environment, batch_id)
    return lake.read_batch(layer, environment, batch_id, version)[0]


# -- Silver and Gold for one batch ----------------------------------------------------------


def curate_batch(lake: Lake, environment: str, batch_id: str) -> Curation:
    bronze, _ = lake.read_batch("bronze", environment, batch_id)
    manifest, _ = lake.read_batch("bronze_manifest", environment, batch_id)
    ledger = lake.read_history("ingestion_ledger", LEDGER_SCHEMA).filter(
        (F.col("batch_id") == batch_id) & (F.col("environment") == environment)
    )
    return Curation.from_bronze(bronze, manifest, batch_attributes(ledger))


def clean_silver(lake: Lake, environment: str, batch_id: str) -> tuple[DataFrame, int]:
    """Validate Bronze batch ``batch_id``; write and return its Silver version, or raise
    :class:`~modelyard.operators.contract.ContractError` naming the first failed check."""
    cur = curate_batch(lake, environment, batch_id)
    status = cur.status.filter(F.col("batch_id") == batch_id).collect()
    C.enforce_batch(status[0] if status else None)
    version = lake.write_batch(cur.silver, "silver", environment, batch_id)
    return lake.read_batch("silver", environment, batch_id, version)[0], version


def build_gold(lake: Lake, environment: str, batch_id: str) -> tuple[DataFrame, int]:
    """Derive Gold from the newest Silver version of a batch; a NULL feature fails it."""
    silver, _ = lake.read_batch("silver", environment, batch_id)
    gold = gold_features(silver)
    nulls = gold.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]).collect()[0]
    bad = [f for f in FEATURES if nulls[f]]
    flag_src = silver.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("InternetService", "PaymentMethod", "TechSupport", "PaperlessBilling")]
    ).collect()[0]
    bad += [c for c in flag_src.asDict() if flag_src[c]]
    if bad:
        raise C.ContractError(f"Gold contract failed for batch {batch_id!r}: NULL values in {', '.join(bad)}")
    version = lake.write_batch(gold.select(*[c for c in GOLD_COLUMNS if c in gold.columns]), "gold", environment, batch_id)
    return lake.read_batch("gold", environment, batch_id, version)[0], version


# -- retraining -------------------------------------------------------------------------------


def retrain(
    lake: Lake,
    environment: str,
    model_name: str,
    batch_id: str,
    job_run_id: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    limits: ReleaseLimits = ReleaseLimits(),
    now: dt.datetime | None = None,
    fail_on_gate: bool = True,
) -> DataFrame:
    """Train both candidates on Gold batch ``batch_id``, register the winner as the next
    version, append its profile, metrics record and alias events, save the model, then
    raise :class:`GateFailure` if a release gate failed (after recording). Run again for the
    same batch, it registers no second version but completes and returns the first."""
    validate_model_name(model_name)
    validate_batch_id(batch_id)
    job_run_id = job_run_id or batch_id
    now = now or _now()
    spark = lake.spark
    run_id = _run_id(model_name, environment, batch_id)
    metrics = lake.read_history("model_metrics")
    if not metrics.filter(F.col("model_run_id") == run_id).isEmpty():
        return _registered(lake, run_id, fail_on_gate)
    gold, _ = lake.read_batch("gold", environment, batch_id)
    if gold.isEmpty():
        raise StageFailed("retrain", f"Gold batch {batch_id!r} is empty")
    res = fit_candidates(gold, config)
    events = lake.read_history("alias_events")
    top = metrics.filter(F.col("model_name") == model_name).agg(F.max(R.version_number("model_version"))).collect()[0][0]
    version = str(int(top or 0) + 1)
    champ = R.champion_metric(events, metrics).filter(F.col("model_name") == model_name).collect()
    champion_auc = champ[0]["champion_roc_auc"] if champ else None
    win = next(m for m in res.metrics if m["is_winner"])
    record = spark.createDataFrame(
        [(model_name, version, run_id, batch_id, job_run_id, environment, win["validation_roc_auc"],
          win["test_roc_auc"], win["test_average_precision"], win["test_f1"], champion_auc)],
        "model_name string, model_version string, model_run_id string, training_batch_id string, "
        "job_run_id string, environment string, validation_roc_auc double, test_roc_auc double, "
        "test_average_precision double, test_f1 double, champion_roc_auc double",
    )
    gated = record.withColumns(R.gate_columns(limits))
    passed = F.lit(True)
    for g in R.GATE_NAMES:
        passed = passed & F.col(g)
    record = gated.withColumn("gate_passed", passed).select(
        *record.columns, "gate_passed", R.gate_results_json().alias("gate_results"),
        F.lit(now).cast("timestamp").alias("registered_ts"),
    )
    profile = feature_profile(res.split.filter(F.col("split") == "train"), config.features).select(
        F.lit(model_name).alias("model_name"), F.lit(version).alias("model_version"),
        F.lit(run_id).alias("model_run_id"), F.lit(batch_id).alias("training_batch_id"),
        F.lit(environment).alias("environment"), "feature", "training_mean", "training_stddev", "training_rows",
        F.lit(now).cast("timestamp").alias("profiled_ts"),
    )
    runs = spark.createDataFrame(
        [
            (
                _run_id(model_name, environment, f"{batch_id}:{t['candidate']}") if not t["is_winner"] else run_id,
                model_name, t["candidate"], batch_id, environment, t["params"], t["decision_threshold"],
                t["feature_list"], t["validation_roc_auc"], t["validation_average_precision"], t["validation_f1"],
                t["test_roc_auc"], t["test_average_precision"], t["test_f1"], t["intercept"], t["weights"], now,
            )
            for t in tracking_rows(res, config)
        ],
        "run_id string, model_name string, candidate string, training_batch_id string, environment string, "
        "params string, decision_threshold double, feature_list string, validation_roc_auc double, "
        "validation_average_precision double, validation_f1 double, test_roc_auc double, "
        "test_average_precision double, test_f1 double, intercept double, weights array<double>, started_ts timestamp",
    )
    # Model and tracking rows first, then profile and metrics, then alias moves.
    _save_winner(lake, res, run_id, config)
    lake.append_history(runs, "training_runs")
    lake.append_history(profile, "training_profiles")
    lake.append_history(record, "model_metrics")
    res.split.unpersist()
    return _registered(lake, run_id, fail_on_gate)


def _registered(lake: Lake, run_id: str, fail_on_gate: bool) -> DataFrame:
    """The record of a run, once its aliases are set; fails if a release gate did."""
    record = lake.read_history("model_metrics").filter(F.col("model_run_id") == run_id)
    rec = record.first()
    announce_versions(lake, run_id)
    if fail_on_gate and not rec["gate_passed"]:
        raise GateFailure(f"{rec['model_name']} version {rec['model_version']} recorded but failed gates: {', '.join(failed_gates(rec))}")
    return record


def failed_gates(record) -> list[str]:
    return [gate for gate, passed in json.loads(record["gate_results"]).items() if not passed]


def _run_id(model_name: str, environment: str, batch_id: str) -> str:
    """The same for every run over one batch, so that a rerun finds what is registered."""
    return hashlib.md5(f"{model_name}|{environment}|{batch_id}".encode()).hexdigest()


def _save_winner(lake: Lake, res, run_id: str, config: TrainingConfig) -> None:
    path = f"{lake.root}/models/{run_id}"
    if res.winner == "gradient_boosting":
        res.trees.write().overwrite().save(path)
    else:
        b, w = res.logistic_unscaled
        lake.spark.createDataFrame(
            [(b, list(w), list(config.features))], "intercept double, weights array<double>, features array<string>"
        ).write.mode("overwrite").parquet(path)


def saved_model(lake: Lake, run_id: str):
    """What a run's version scores with, in this or a later session: its (intercept, weights),
    else the tree model saved under its run id, else None."""
    known = coefficients_of(lake.read_history("training_runs"), run_id)
    path = f"{lake.root}/models/{run_id}"
    if known is None and lake.exists(f"{path}/metadata"):
        return GBTClassificationModel.load(path)
    return known


def announce_versions(lake: Lake, run: str) -> None:
    """Append the alias events of every recorded version that has none: those of this run,
    and of any earlier run that stopped after writing its records."""
    events = R.registration_events(lake.read_history("model_metrics"), lake.read_history("alias_events"))
    lake.append_history(_materialize(lake, events, "alias_moves", "all", run), "alias_events")


def register_winners(
    lake: Lake, limits: ReleaseLimits = ReleaseLimits(), now: dt.datetime | None = None
) -> DataFrame:
    """Register every gated winner of the tracking history that has no version yet: one
    metrics record each (failed ones included), a candidate alias event for every new
    version and a staging event only for those that passed. Records are written first, so
    the alias events never point at an unwritten record; a run that stopped in between is
    completed by the next one."""
    now = now or _now()
    records = R.model_metrics_records(
        lake.read_history("training_runs"), lake.read_history("model_metrics"), lake.read_history("alias_events"),
        now, limits,
    )
    run = f"run-{now.strftime('%Y%m%dT%H%M%S%f')}"
    staged = _materialize(lake, records, "registrations", "all", run)
    lake.append_history(staged, "model_metrics")
    announce_versions(lake, run)
    return staged


# -- scoring and monitoring ----------------------------------------------------------------


def score_batch(
    lake: Lake,
    environment: str,
    model_name: str,
    alias: str,
    batch_id: str,
    threshold: float = 0.5,
    now: dt.datetime | None = None,
) -> tuple[DataFrame, int]:
    """Score Gold batch ``batch_id`` with the version ``alias`` points to; the model and
    Gold versions are resolved once and read exactly. Predictions go to a new version."""
    validate_scoring(model_name, alias, threshold)
    validate_batch_id(batch_id)
    version, run_id = resolve_alias(lake.read_history("alias_events"), model_name, alias)
    model = saved_model(lake, run_id)
    gold_versions = lake.versions("gold", environment, batch_id)
    if not gold_versions:
        raise StageFailed("score", f"no Gold batch {batch_id!r}")
    gold, gv = lake.read_batch("gold", environment, batch_id, gold_versions[-1])
    preds = score(gold, model, environment=environment, model_name=model_name, alias=alias,
                  model_version=version, model_run_id=run_id, threshold=threshold, gold_version=gv,
                  scored_ts=now or _now())
    pv = lake.write_batch(preds, "predictions", environment, batch_id)
    written, _ = lake.read_batch("predictions", environment, batch_id, pv)
    if written.isEmpty():
        raise StageFailed("score", f"Gold batch {batch_id!r} is empty")
    return written, pv


def monitor_batch(
    lake: Lake,
    environment: str,
    batch_id: str,
    limits: MonitoringLimits = MonitoringLimits(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Record six monitoring rows for the newest predictions of a batch, then raise
    :class:`~modelyard.plans.monitoring.MonitoringBreach` naming every breached metric."""
    preds, _ = lake.read_batch("predictions", environment, batch_id)
    lineage = preds.select(*M.LINEAGE).distinct().limit(2).collect()
    if len(lineage) != 1:
        raise StageFailed("monitor", f"predictions of {batch_id!r} carry {len(lineage)} lineages, expected one")
    model_name, version, gv = lineage[0]["_model_name"], lineage[0]["_model_version"], lineage[0]["_gold_version"]
    gold, _ = lake.read_batch("gold", environment, batch_id, gv)
    check = preds.join(gold.select("_batch_id", "customerID", "churn_label").withColumnRenamed("churn_label", "_y"),
                       ["_batch_id", "customerID"], "left").agg(
        F.count_if(F.col("_y").isNull()).alias("unmatched"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    if check["unmatched"]:
        raise StageFailed("monitor", f"{check['unmatched']} prediction(s) have no labelled Gold row")
    profile = drift.profile_of(lake.read_history("training_profiles"), model_name, version)
    shifts = drift.feature_shift(drift.feature_means(gold), profile)
    rows = M.monitoring_rows(preds, shifts, limits, now or _now())
    recorded = _materialize(lake, rows, "monitoring", environment, batch_id)
    lake.append_history(recorded, "monitoring_metrics")
    breached = [r["metric"] for r in recorded.filter(~F.col("passed")).select("metric").collect()]
    if breached:
        raise M.MonitoringBreach(f"batch {batch_id!r} breached: {', '.join(breached)}")
    return recorded


# -- promotion ---------------------------------------------------------------------------------


def promote(
    lake: Lake,
    model_name: str,
    approved_by: str | None,
    confirm: str | None,
    version: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Move ``production`` to the staging version on an approved, confirmed request; the
    promotion row is appended as the production alias event in one write."""
    validate_model_name(model_name)
    spark = lake.spark
    req = spark.createDataFrame(
        [(model_name, version, approved_by, confirm)],
        "model_name string, model_version string, approved_by string, confirm string",
    )
    checked = R.promotion_checks(req, lake.read_history("alias_events"), lake.read_history("model_metrics"),
                                 PROMOTE_TOKEN).collect()
    if checked[0]["refused_reason"]:
        raise PromotionRefused(f"promotion of {model_name} refused: {checked[0]['refused_reason']}")
    c = checked[0]
    # The decided row is rebuilt from the collected values, so the append below does not
    # read the alias table it writes to.
    promo = spark.createDataFrame(
        [(model_name, c["promoted_version"], c["previous_version"], approved_by, c["passing_environment"],
          c["passing_run_id"], c["passing_batch_id"], now or _now())],
        "model_name string, promoted_version string, previous_version string, approved_by string, "
        "environment string, model_run_id string, training_batch_id string, promoted_ts timestamp",
    )
    lake.append_history(R.promotion_events(promo), "alias_events")
    return promo


# -- scheduled jobs -------------------------------------------------------------------------------


REPORT_SCHEMA = (
    "job string, environment string, batch_id string, stages_done array<string>, failed_stage string, reason string, "
    "reported_ts timestamp"
)


@dataclass
class JobReport:
    stage: str | None = None
    reason: str | None = None
    stages_done: list[str] = field(default_factory=list)

    def record(self, lake: Lake, job: str, environment: str, batch_id: str, now: dt.datetime) -> None:
        """Append to the ``job_reports`` history how far the job came and why it stopped."""
        row = (job, environment, batch_id, self.stages_done, self.stage, self.reason, now)
        lake.append_history(lake.spark.createDataFrame([row], REPORT_SCHEMA), "job_reports")


def weekly_retraining(
    lake: Lake, landed: DataFrame, rows: DataFrame, environment: str, model_name: str, batch_id: str,
    config: TrainingConfig = TrainingConfig(), now: dt.datetime | None = None,
) -> tuple[DataFrame | None, JobReport]:
    """Ingest new training files, clean, build features, retrain and register. Stops at
    the first failed stage and reports it; a failed stage writes nothing later."""
    validate_ingest(environment, "training", batch_id)
    validate_model_name(model_name)
    report = JobReport()
    now = now or _now()
    try:
        ingest_bronze(lake, landed, rows, environment, "training", batch_id, batch_id, now)
        report.stages_done.append("ingest")
        clean_silver(lake, environment, batch_id)
        report.stages_done.append("silver")
        build_gold(lake, environment, batch_id)
        report.stages_done.append("gold")
        record = retrain(lake, environment, model_name, batch_id, batch_id, config, now=now, fail_on_gate=False)
        report.stages_done.append("retrain")
        made = record.first()
        if not made["gate_passed"]:
            report.stage, report.reason = "release_gates", f"recorded, but not staged: failed {', '.join(failed_gates(made))}"
    except (StageFailed, C.ContractError, GateFailure, ValueError) as exc:
        record = None
        report.stage = ["ingest", "silver", "gold", "retrain"][len(report.stages_done)]
        report.reason = str(exc)
    report.record(lake, "weekly_retraining", environment, batch_id, now)
    return record, report


def daily_scoring(
    lake: Lake, landed: DataFrame, rows: DataFrame, environment: str, model_name: str, batch_id: str,
    threshold: float = 0.5, now: dt.datetime | None = None,
) -> tuple[DataFrame | None, JobReport]:
    """Ingest new scoring files, clean, build features, score with the environment's
    alias, then monitor. A monitoring breach keeps the predictions but is reported."""
    alias = alias_for(environment)
    validate_ingest(environment, "scoring", batch_id)
    validate_scoring(model_name, alias, threshold)
    report = JobReport()
    now = now or _now()
    stages = ["ingest", "silver", "gold", "score", "monitor"]
    preds = None
    try:
        ingest_bronze(lake, landed, rows, environment, "scoring", batch_id, batch_id, now)
        report.stages_done.append("ingest")
        clean_silver(lake, environment, batch_id)
        report.stages_done.append("silver")
        build_gold(lake, environment, batch_id)
        report.stages_done.append("gold")
        preds, _ = score_batch(lake, environment, model_name, alias, batch_id, threshold, now)
        report.stages_done.append("score")
        monitor_batch(lake, environment, batch_id, now=now)
        report.stages_done.append("monitor")
    except (StageFailed, C.ContractError, M.MonitoringBreach, drift.IncompleteProfile, ValueError, RuntimeError) as exc:
        report.stage = stages[len(report.stages_done)]
        report.reason = str(exc)
    report.record(lake, "daily_scoring", environment, batch_id, now)
    return preds, report


def release_cycle(
    lake: Lake, features: DataFrame, environment: str, model_name: str, batch_id: str, approved_by: str, confirm: str,
    threshold: float = 0.5, config: TrainingConfig = TrainingConfig(), limits: ReleaseLimits = ReleaseLimits(),
    now: dt.datetime | None = None,
) -> tuple[DataFrame, JobReport]:
    """Retrain on Gold batch ``batch_id``, promote the new version if it passes its release
    gates, then score the stored ``features`` with whichever version is in production.

    ``features`` holds (environment, batch_id, gold_version, customerID, features); of each batch
    of the environment its newest Gold version counts, and repeated rows count once. If training,
    a gate or the promotion fails, production stays as it is and scores; the report names the
    stage and the reason. A rerun registers and promotes nothing twice. Predictions are added to
    ``released_predictions`` in the lake by batch and scoring run, beside all earlier ones.
    """
    validate_model_name(model_name)
    validate_scoring(model_name, "production", threshold)
    report, now = JobReport(), now or _now()
    stage = "retrain"
    try:
        made = retrain(lake, environment, model_name, batch_id, batch_id, config, limits, now, fail_on_gate=False).first()
        report.stages_done.append(stage)
        stage = "release_gates"
        if not made["gate_passed"]:
            raise GateFailure(f"version {made['model_version']} failed {', '.join(failed_gates(made))}")
        report.stages_done.append(stage)
        stage = "promote"
        if not _was_promoted(lake, model_name, made["model_version"]):
            promote(lake, model_name, approved_by, confirm, made["model_version"], now)
        report.stages_done.append(stage)
    except (RuntimeError, ValueError, PySparkException) as exc:
        report.stage, report.reason = stage, str(exc)
    try:
        scored = _score_released(lake, features, environment, model_name, threshold)
        report.stages_done.append("score")
    except Exception as exc:
        report.stage, report.reason = "score", "; ".join(filter(None, (report.reason, str(exc))))
        raise
    finally:
        report.record(lake, "release_cycle", environment, batch_id, now)
    return scored, report


def _was_promoted(lake: Lake, model_name: str, version: str) -> bool:
    """Whether a version has been in production: a rerun doesn't bring it back after a rollback."""
    events = lake.read_history("alias_events").filter((F.col("model_name") == model_name) & (F.col("alias") == "production"))
    return not events.filter(F.col("model_version") == version).isEmpty()


def _score_released(lake: Lake, features: DataFrame, environment: str, model_name: str, threshold: float) -> DataFrame:
    version, run_id = resolve_alias(lake.read_history("alias_events"), model_name, "production")
    model = saved_model(lake, run_id)
    if model is None:
        raise ScoringError(f"{model_name} version {version} (run {run_id}) has no model to score with")
    own = features.filter(F.col("environment") == environment)
    newest = own.groupBy("batch_id").agg(F.max("gold_version").alias("gold_version"))
    rows = own.join(newest, ["batch_id", "gold_version"], "left_semi").distinct()
    scoring_run = uuid.uuid4().hex
    scored = with_probability(rows, model).select(
        "environment", "batch_id", F.lit(scoring_run).alias("scoring_run"), "gold_version", KEY, PROBABILITY,
        decide(PROBABILITY, threshold).alias(PREDICTION), F.lit(version).alias("model_version"), F.lit(run_id).alias("model_run_id"),
    )
    table = VersionedTable(lake.spark, f"{lake.root}/released_predictions", ("environment", "batch_id", "scoring_run"), scored.schema)
    table.write(scored)
    return table.read().filter(F.col("scoring_run") == scoring_run).drop("environment", "scoring_run")
