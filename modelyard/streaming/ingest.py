"""Continuous Bronze ingestion with Structured Streaming.

The stream carries file announcements (rows shaped like ``landed_files``). Each
micro-batch keeps the versions not yet recorded in the ledger for their environment
and role, writes their lines as Bronze batch ``stream-<stream id>-<epoch>`` and appends the
ledger rows. The stream id lives in the checkpoint, so a restart goes on with its own
batches and a new checkpoint never touches those of another. Progress is the query's checkpoint plus the ledger: a micro-batch replayed after
a crash excludes only versions recorded under *other* batches, so it rewrites the same
rows as a new version of the same batch and appends no ledger row twice. Late files
(old modification time, announced after newer ones) are taken like any other; a file
replaced in place is a new version and is taken again.
"""

from __future__ import annotations

import datetime as dt
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.ledger import LEDGER_COLUMNS, ledger_entries, not_yet_recorded
from modelyard.sources.landing import FILE_IDENTITY
from modelyard.sources.lake import Lake
from modelyard.spec import REQUIRED_RAW_COLUMNS

STREAM_LAYER = "stream_bronze"
STREAM_SCOPE = "all"
STREAM_COLUMNS = (*REQUIRED_RAW_COLUMNS, "_environment", "_input_role", "_source_file", "_batch_id")


def _ledger_schema():
    from modelyard.plans.jobs import LEDGER_SCHEMA

    return LEDGER_SCHEMA


def process_announcements(lake: Lake, announced: DataFrame, rows: DataFrame, epoch_id: int, stream_id: str) -> int:
    """Ingest one micro-batch of file announcements; returns the ledger rows added. Only the
    lines of announced files are read, once."""
    batch_id = f"stream-{stream_id}-{epoch_id}"
    ledger = lake.read_history("ingestion_ledger", _ledger_schema())
    keys = ["environment", "input_role", *FILE_IDENTITY]
    recorded_elsewhere = (
        ledger.filter(F.col("batch_id") != batch_id)
        .select(
            "environment", "input_role",
            F.col("source_file").alias("file_path"),
            F.col("source_modified_ts").alias("modified_ts"),
            F.col("source_size").alias("size_bytes"),
        )
        .distinct()
    )
    files = (
        announced.dropDuplicates(keys)
        .join(recorded_elsewhere, keys, "left_anti")
    )
    version = lake.write_batch(files.withColumn("batch_id", F.lit(batch_id)), "stream_manifest", STREAM_SCOPE, batch_id)
    files, _ = lake.read_batch("stream_manifest", STREAM_SCOPE, batch_id, version)
    if files.limit(1).count() == 0:
        return 0
    bronze = rows.join(files.select("file_id", "file_path", "environment", "input_role"), "file_id", "inner").select(
        *REQUIRED_RAW_COLUMNS,
        F.col("environment").alias("_environment"),
        F.col("input_role").alias("_input_role"),
        F.col("file_path").alias("_source_file"),
        F.lit(batch_id).alias("_batch_id"),
        F.col("file_id").alias("_file_id"),
    )
    written = lake.write_batch(bronze, STREAM_LAYER, STREAM_SCOPE, batch_id)
    bronze, _ = lake.read_batch(STREAM_LAYER, STREAM_SCOPE, batch_id, written)
    # A file without lines isn't consumed.
    files = files.join(bronze.select(F.col("_file_id").alias("file_id")).distinct(), "file_id", "left_semi")
    now = dt.datetime.now(dt.timezone.utc)
    added = 0
    for (env, role) in [(r["environment"], r["input_role"]) for r in files.select("environment", "input_role").distinct().collect()]:
        scoped = files.filter((F.col("environment") == env) & (F.col("input_role") == role))
        entries = not_yet_recorded(ledger_entries(scoped, env, role, batch_id, batch_id, now), ledger)
        pending_v = lake.write_batch(entries, "stream_ledger_pending", STREAM_SCOPE, f"{batch_id}-{env}-{role}")
        pending, _ = lake.read_batch("stream_ledger_pending", STREAM_SCOPE, f"{batch_id}-{env}-{role}", pending_v)
        n = pending.count()
        if n:
            lake.append_history(pending.select(*LEDGER_COLUMNS), "ingestion_ledger")
        added += n
    return added


def start_stream_ingest(
    lake: Lake,
    announcements: DataFrame,
    rows: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; ``announcements`` is a streaming DataFrame of listing rows."""
    started, stream = Event(), []

    def handle(batch: DataFrame, epoch_id: int) -> None:
        started.wait()
        process_announcements(lake, batch, rows, epoch_id, stream[0])

    writer = announcements.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    stream.append(query.id.replace("-", ""))  # kept in the checkpoint, so the same after a restart
    started.set()
    return query


def stream_bronze_rows(lake: Lake) -> DataFrame:
    """All rows the stream has ingested: the newest version of every stream batch."""
    paths = []
    for batch_id in lake.batch_ids(STREAM_LAYER, STREAM_SCOPE):
        versions = lake.versions(STREAM_LAYER, STREAM_SCOPE, batch_id)
        if versions:
            paths.append(f"{lake.batch_path(STREAM_LAYER, STREAM_SCOPE, batch_id)}/v={versions[-1]}")
    if not paths:
        schema = ", ".join(f"`{c}` string" for c in STREAM_COLUMNS)
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.parquet(*paths).select(*STREAM_COLUMNS)
