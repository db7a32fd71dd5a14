"""Operators over the ingestion ledger: which file versions belong to which batch, which
are new, which were replaced in place, and which were recorded twice.

A file version is (path, modification time, size). The ledger and the listing are
file-level tables, far smaller than the lines. All joins are left to the planner; where
one shuffles the lines, adaptive execution splits a skewed file's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.sources.landing import FILE_IDENTITY, file_line_counts

LEDGER_IDENTITY = ("source_file", "source_modified_ts", "source_size")
LEDGER_COLUMNS = (*LEDGER_IDENTITY, "environment", "input_role", "batch_id", "job_run_id", "ingested_ts")


def _ledger_as_files(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        F.col("source_file").alias("file_path"),
        F.col("source_modified_ts").alias("modified_ts"),
        F.col("source_size").alias("size_bytes"),
        *[c for c in ledger.columns if c not in LEDGER_IDENTITY],
    )


def batch_files(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (batch_id, file) pairs: listed file versions equal to one of the batch's
    entries. Repeated ledger rows collapse; entries for unlisted files match nothing."""
    entries = _ledger_as_files(ledger).select("batch_id", *FILE_IDENTITY).distinct()
    return entries.join(landed.select("file_id", *FILE_IDENTITY), list(FILE_IDENTITY), "inner").select(
        "batch_id", "file_id", *FILE_IDENTITY
    )


def batch_attributes(ledger: DataFrame) -> DataFrame:
    """One row per ledger batch: greatest environment, role, job run and ingest time."""
    return ledger.groupBy("batch_id").agg(
        F.max("environment").alias("environment"),
        F.max("input_role").alias("input_role"),
        F.max("job_run_id").alias("job_run_id"),
        F.max("ingested_ts").alias("ingested_ts"),
    )


def files_with_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of ``files`` that have lines, with their ``line_count``. Lines of other files are
    dropped where they are read, before any are counted."""
    own = rows.select("file_id").join(files.select("file_id"), "file_id", "left_semi")
    return files.join(file_line_counts(own), "file_id")


def consumed_elsewhere(ledger: DataFrame, batch_id: str) -> DataFrame:
    """File versions recorded per environment and role by a batch other than ``batch_id``."""
    return (
        _ledger_as_files(ledger)
        .filter(F.col("batch_id") != F.lit(batch_id))
        .select("environment", "input_role", *FILE_IDENTITY)
        .distinct()
    )


def unprocessed_files(landed: DataFrame, rows: DataFrame, ledger: DataFrame, batch_id: str) -> DataFrame:
    """Listed file versions with lines that no other batch of the same environment and
    role has consumed. A file replaced in place (same path, new time or size) is new."""
    keys = ["environment", "input_role", *FILE_IDENTITY]
    return files_with_lines(landed.join(consumed_elsewhere(ledger, batch_id), keys, "left_anti"), rows)


def new_files_for(
    landed: DataFrame, rows: DataFrame, ledger: DataFrame, environment: str, input_role: str, batch_id: str
) -> DataFrame:
    """The file versions an ingest run of (environment, role, batch) consumes."""
    scoped = landed.filter((F.col("environment") == environment) & (F.col("input_role") == input_role))
    return unprocessed_files(scoped, rows, ledger, batch_id)


def ledger_entries(
    files: DataFrame, environment: str, input_role: str, batch_id: str, job_run_id: str, ingested_ts: dt.datetime
) -> DataFrame:
    """Ledger rows recording ``files`` as consumed by one run; one time for all rows."""
    return files.select(
        F.col("file_path").alias("source_file"),
        F.col("modified_ts").alias("source_modified_ts"),
        F.col("size_bytes").alias("source_size"),
        F.lit(environment).alias("environment"),
        F.lit(input_role).alias("input_role"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(job_run_id).alias("job_run_id"),
        F.lit(ingested_ts).cast("timestamp").alias("ingested_ts"),
    ).dropDuplicates(list(LEDGER_IDENTITY))


def not_yet_recorded(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop entries whose (version, environment, role, batch) the ledger already has, so
    a retried run appends nothing twice."""
    keys = [*LEDGER_IDENTITY, "environment", "input_role", "batch_id"]
    return entries.join(ledger.select(*keys).distinct(), keys, "left_anti")


def replaced_files(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose path was consumed (same environment and role) only with another
    modification time or size, with the most recently ingested previous version."""
    scope = ["environment", "input_role", "file_path"]
    led = _ledger_as_files(ledger)
    previous = led.groupBy(*scope).agg(
        F.max(F.struct("ingested_ts", "modified_ts", "size_bytes", "batch_id")).alias("prev")
    )
    same_version = led.select("environment", "input_role", *FILE_IDENTITY).distinct()
    return (
        landed.join(same_version, ["environment", "input_role", *FILE_IDENTITY], "left_anti")
        .join(previous, scope, "inner")
        .select(
            "file_id",
            F.col("file_path").alias("source_file"),
            "environment",
            "input_role",
            F.col("modified_ts").alias("current_modified_ts"),
            F.col("size_bytes").alias("current_size"),
            F.col("prev.modified_ts").alias("previous_modified_ts"),
            F.col("prev.size_bytes").alias("previous_size"),
            F.col("prev.batch_id").alias("previous_batch_id"),
        )
    )


def ledger_duplicate_entries(ledger: DataFrame) -> DataFrame:
    """File versions recorded more than once per environment and role."""
    keys = ["environment", "input_role", *LEDGER_IDENTITY]
    return (
        ledger.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("ingested_ts").alias("first_ingested_ts"),
            F.max("ingested_ts").alias("last_ingested_ts"),
        )
        .filter(F.col("entries") > 1)
    )


def compacted(ledger: DataFrame) -> DataFrame:
    """One row per consumed file version and batch, with the greatest job run and ingest time
    of the rows that retried runs repeated."""
    keys = ["environment", "input_role", *LEDGER_IDENTITY, "batch_id"]
    return ledger.groupBy(*keys).agg(F.max("job_run_id").alias("job_run_id"), F.max("ingested_ts").alias("ingested_ts")).select(*LEDGER_COLUMNS)
