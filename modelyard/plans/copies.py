"""Leave files out of ingestion that repeat others under a new name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators.copies import DIGEST, content_digests
from modelyard.sources.lake import Lake, stored, temporary_tables
from modelyard.sources.landing import FILE_IDENTITY
from modelyard.spec import REQUIRED_RAW_COLUMNS

SCOPE = ("environment", "input_role")
KNOWN = "environment string, input_role string, file_path string, modified_ts timestamp, size_bytes long, lines long, sum_a decimal(30,0), sum_b decimal(30,0), seen_ts timestamp"


def without_renamed_copies(lake: Lake, landed: DataFrame, rows: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """``landed`` without the files whose content another file of the same environment and role
    has brought before, under another path. Hand the result to an ingest job.

    The digest of each file version is kept in the ``file_contents`` history, so only new
    versions are read. ``renamed_files`` records which file each copy repeats. A file that is
    replaced by the same content under its own path isn't a copy."""
    now = now or dt.datetime.now(dt.timezone.utc)
    identity = [*SCOPE, *FILE_IDENTITY]
    known_columns = [*identity, *DIGEST, "seen_ts"]
    with temporary_tables(lake.spark):
        known = lake.read_history("file_contents", StructType.fromDDL(KNOWN))
        new = landed.join(known.select(*identity), identity, "left_anti").select("file_id", *identity)
        digests = content_digests(rows.join(new.select("file_id"), "file_id", "left_semi"), ["file_id"], REQUIRED_RAW_COLUMNS)
        fresh = stored(new.join(digests, "file_id").withColumn("seen_ts", F.lit(now).cast("timestamp")).select(*known_columns))
        lake.append_history(fresh, "file_contents")
        contents = lake.read_history("file_contents")
        first = contents.groupBy(*SCOPE, *DIGEST).agg(F.min(F.struct("seen_ts", "modified_ts", "file_path")).alias("first"))
        copies = contents.join(first, [*SCOPE, *DIGEST]).filter("file_path <> first.file_path").select(*identity, F.col("first.file_path").alias("original_path"))
        recorded = lake.read_history("renamed_files", StructType([*copies.schema.fields]))
        lake.append_history(stored(copies.join(recorded, identity, "left_anti").select(*copies.columns)), "renamed_files")
    return landed.join(lake.read_history("renamed_files").select(*identity), identity, "left_anti")
