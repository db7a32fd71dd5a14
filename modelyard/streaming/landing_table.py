"""The current lines of a landing folder, kept up to date while files arrive and are replaced.

Each micro-batch appends the lines of its files to ``<root>/lines`` and after that one row per
file to ``<root>/files``. A file's lines are those that its newest row in ``files`` points to, so
a replaced version disappears in the moment in which the new one appears, and lines of a batch
that was interrupted or repeated are never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelyard.sources.csv_records import FILE_IDENTITY, by_name, csv_records, headers
from modelyard.sources.lake import hadoop_path, temporary_tables
from modelyard.streaming.landing_source import LandingFolder

FILES = "file_path string, modified_ts timestamp, size_bytes long, batch long, attempt string"


def _no_scheme(path: Column) -> Column:
    """Local files are known without one."""
    return F.regexp_replace(path, "^file:/+", "/")


def _listed_path() -> Column:
    """The path that Spark gives with escapes, as it is written in the listing."""
    return _no_scheme(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))))


class LandingTable:
    """The lines of the CSV files in ``folder``, with ``columns`` by name; kept under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, columns: Sequence[str]):
        self.spark, self.folder, self.root, self.columns = spark, folder.rstrip("/"), root.rstrip("/"), list(columns)

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream, by default to take in what is there and stop; for the keywords see
        ``DataStreamWriter.trigger``. A restart goes on where the last run ended."""
        self.spark.dataSource.register(LandingFolder)
        versions = self.spark.readStream.format("landing_folder").option("path", self.folder).option("log", f"{self.root}/log").load()
        return (
            versions.writeStream.foreachBatch(self.take_in).option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start()
        )

    def take_in(self, versions: DataFrame, batch: int) -> None:
        """Append the lines of the files in ``versions``. Only their paths reach the driver, which
        hands them to Spark's reader. A file that has changed again since it was listed is left
        to the next batch."""
        listed = self.spark.createDataFrame(versions.collect(), versions.schema).withColumn("file_path", _no_scheme(F.col("file_path")))
        paths = [r["file_path"] for r in versions.filter("size_bytes > 0").select("file_path").distinct().collect()]
        run = [F.lit(batch).cast("long").alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")]
        with temporary_tables(self.spark):
            taken = listed.filter("size_bytes = 0")
            if paths:
                records = csv_records(self.spark, paths)
                heads = headers(records)
                read = heads.select(_listed_path().alias("file_path"), *FILE_IDENTITY[1:])
                taken = taken.union(listed.join(read, list(FILE_IDENTITY), "left_semi"))
                lines = by_name(records, heads, self.columns).withColumn("file_path", _listed_path())
                lines.select("file_path", *self.columns, *run).write.mode("append").parquet(f"{self.root}/lines")
            taken.distinct().select(*FILE_IDENTITY, *run).coalesce(1).write.mode("append").parquet(f"{self.root}/files")

    def _table(self, name: str, schema: str) -> DataFrame:
        path, fs = hadoop_path(self.spark, f"{self.root}/{name}/_SUCCESS")
        known = StructType.fromDDL(schema)
        return self.spark.read.schema(known).parquet(f"{self.root}/{name}") if fs.exists(path) else self.spark.createDataFrame([], known)

    def files(self) -> DataFrame:
        """(file_path, modified_ts, size_bytes, version, batch, attempt): the newest version of each file,
        and how many there have been."""
        newest = F.max(F.struct("batch", "modified_ts", "size_bytes", "attempt")).alias("n")
        found = self._table("files", FILES).groupBy("file_path").agg(newest, F.count_distinct("modified_ts", "size_bytes").cast("int").alias("version"))
        return found.select("file_path", "n.modified_ts", "n.size_bytes", "version", "n.batch", "n.attempt")

    def current(self) -> DataFrame:
        """(file_path, version, ``columns``): the lines of each file's newest version. The list of
        files is sent to all tasks, so the lines stay where they are read."""
        fields = ", ".join(f"`{c}` string" for c in self.columns)
        lines = self._table("lines", f"file_path string, {fields}, batch long, attempt string")
        newest = self.files().select("file_path", "attempt", "version")
        return lines.join(F.broadcast(newest), ["file_path", "attempt"]).select("file_path", "version", *self.columns)
