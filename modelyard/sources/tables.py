"""Load the platform's tables from a folder of Parquet files (``<path>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("landed_files", "customer_rows")
HISTORY_TABLES = ("ingestion_ledger", "training_runs", "model_metrics", "alias_events", "training_profiles")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table as a stream. The source takes a folder, or files by a pattern: with the brackets, a
    table that is a single file is found as well."""
    schema = read_table(spark, path, name).schema
    return spark.readStream.schema(schema).parquet(f"{path.rstrip('/')}/{name}.parque[t]")


class Tables:
    """Lazy accessors for the tables in one folder; each read is a pruned Parquet scan."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.path, name)
