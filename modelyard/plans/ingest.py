"""Ingestion reports over the landing listing and the ledger, each a function of
(spark, tables_path)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import ledger as L
from modelyard.sources.lake import stored
from modelyard.sources.tables import Tables


def unprocessed_files(spark: SparkSession, path: str, batch_id: str = "none") -> DataFrame:
    """File versions with lines that no batch other than ``batch_id`` consumed."""
    t = Tables(spark, path)
    return L.unprocessed_files(t.landed_files, t.customer_rows, t.ingestion_ledger, batch_id).select(
        "environment",
        "input_role",
        F.col("file_path").alias("source_file"),
        F.col("modified_ts").alias("source_modified_ts"),
        F.col("size_bytes").alias("source_size"),
    )


def new_ledger_entries(
    spark: SparkSession,
    path: str,
    environment: str = "prod",
    input_role: str = "training",
    batch_id: str = "ingest-check-2",
    job_run_id: str | None = None,
    ingested_ts: dt.datetime | None = None,
) -> DataFrame:
    """Ledger rows an ingest run of (environment, role, batch) would append."""
    t = Tables(spark, path)
    files = L.new_files_for(t.landed_files, t.customer_rows, t.ingestion_ledger, environment, input_role, batch_id)
    entries = L.ledger_entries(
        files, environment, input_role, batch_id, job_run_id or batch_id,
        ingested_ts or dt.datetime.now(dt.timezone.utc),
    )
    return L.not_yet_recorded(entries, t.ingestion_ledger)


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """Listed files consumed before only in another version."""
    t = Tables(spark, path)
    return L.replaced_files(t.landed_files, t.ingestion_ledger)


def ledger_duplicate_entries(spark: SparkSession, path: str) -> DataFrame:
    """File versions recorded more than once in the ledger."""
    return L.ledger_duplicate_entries(Tables(spark, path).ingestion_ledger)


def ledger_compaction(spark: SparkSession, path: str) -> DataFrame:
    """The ledger with repeated rows collapsed, written whole before anything may replace
    the old one; the old ledger stays as it is."""
    return stored(L.compacted(Tables(spark, path).ingestion_ledger))
