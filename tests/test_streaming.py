"""Restart safety of the streaming ingest: each file version is taken once."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from modelyard.plans.jobs import LEDGER_SCHEMA
from modelyard.sources.lake import Lake
from modelyard.spec import REQUIRED_RAW_COLUMNS
from modelyard.streaming.ingest import process_announcements, start_stream_ingest, stream_bronze_rows

RAW = ", ".join(f"`{c}` string" for c in REQUIRED_RAW_COLUMNS)
T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
LANDED = ("file_id bigint, file_path string, modified_ts timestamp, size_bytes bigint, input_role string, "
          "environment string, header string")


def _line(fid, cid):
    return (fid, cid, "0", "5", "One year", "DSL", "Mailed check", "No", "No", "20.0", "100.0", "No")


def test_stream_survives_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, f"{root}/lake")
    lake.append_history(spark.createDataFrame([], LEDGER_SCHEMA), "ingestion_ledger")
    header = ",".join(REQUIRED_RAW_COLUMNS)
    files = [
        (1, "a.csv", T0, 10, "scoring", "prod", header),
        (2, "b.csv", T0, 20, "scoring", "prod", header),
        (3, "late.csv", T0 - dt.timedelta(days=30), 30, "scoring", "prod", header),
        (4, "a.csv", T0 + dt.timedelta(days=1), 11, "scoring", "prod", header),
        (5, "no_lines.csv", T0, 5, "scoring", "prod", header),
    ]
    rows = spark.createDataFrame(
        [_line(1, "C1"), _line(1, "C1"), _line(2, "C2"), _line(3, "C3"), _line(4, "C1")], f"file_id bigint, {RAW}"
    )
    listing = spark.createDataFrame(files, LANDED)
    watch, checkpoint = f"{root}/announcements", f"{root}/checkpoint"

    def announce(ids, part):
        listing.filter(F.col("file_id").isin(ids)).coalesce(1).write.parquet(f"{watch}/part={part}")

    def run():
        stream = spark.readStream.schema(listing.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(watch)
        start_stream_ingest(lake, stream, rows, checkpoint).awaitTermination()

    announce([1, 2], 0)
    run()
    assert stream_bronze_rows(lake).count() == 3
    # After a stop: a late file, a replaced version of a.csv, a re-announced b.csv and a
    # file without lines arrive; the restart takes only the new versions.
    announce([3, 4, 2, 5], 1)
    run()
    got = stream_bronze_rows(lake)
    assert got.count() == 5
    assert sorted(r["customerID"] for r in got.collect()) == ["C1", "C1", "C1", "C2", "C3"]
    ledger = lake.read_history("ingestion_ledger")
    assert ledger.count() == 4
    assert ledger.groupBy("source_file", "source_modified_ts", "source_size").count().filter("count > 1").count() == 0
    # Replaying a micro-batch after a crash rewrites it and records nothing twice.
    _, stream_id, last = max((b.split("-") for b in lake.batch_ids("stream_bronze", "all")), key=lambda b: int(b[2]))
    replay = listing.filter(F.col("file_id").isin([3, 4, 2, 5]))
    assert process_announcements(lake, replay, rows, int(last), stream_id) == 0
    assert stream_bronze_rows(lake).count() == 5 and lake.read_history("ingestion_ledger").count() == 4


def test_second_checkpoint_keeps_earlier_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, f"{root}/lake")
    lake.append_history(spark.createDataFrame([], LEDGER_SCHEMA), "ingestion_ledger")
    rows = spark.createDataFrame([_line(1, "C1"), _line(2, "C2")], f"file_id bigint, {RAW}")
    for k in (1, 2):
        listing = spark.createDataFrame([(k, f"{k}.csv", T0, 10, "scoring", "prod", "x")], LANDED)
        listing.coalesce(1).write.parquet(f"{root}/watch{k}")
        stream = spark.readStream.schema(listing.schema).parquet(f"{root}/watch{k}")
        start_stream_ingest(lake, stream, rows, f"{root}/checkpoint{k}").awaitTermination()
    assert sorted(r["customerID"] for r in stream_bronze_rows(lake).collect()) == ["C1", "C2"]
