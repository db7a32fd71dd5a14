"""The landing zone: a listing of landed file versions and the CSV lines they hold.

The platform works on two tables: ``landed_files`` (one row per listed file version,
identity = path, modification time, size, plus its header line) and ``customer_rows``
(one row per CSV data line, fields by column name, as text). :func:`read_csv_landing`
builds both from a folder of real CSV files; the rest works on either source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.sources.csv_records import FILE_IDENTITY, by_name, csv_records, headers
from modelyard.spec import REQUIRED_RAW_COLUMNS


def file_line_counts(rows: DataFrame) -> DataFrame:
    """Lines per file_id; a partial aggregate, so a huge file collapses map-side."""
    return rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))


def listed_lines(landed: DataFrame, rows: DataFrame, raw_columns: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Lines of listed files with their file's identity, role and environment.

    Lines of unlisted files are dropped. The listing is file-level and small next to the
    lines; adaptive execution broadcasts it when its measured size allows.
    """
    files = landed.select("file_id", *FILE_IDENTITY, "input_role", "environment")
    return rows.select("file_id", *raw_columns).join(files, "file_id", "inner")


def read_landed_rows(landed: DataFrame, rows: DataFrame, raw_columns: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Every listed line as text with its file identity (no trimming or typing)."""
    return listed_lines(landed, rows, raw_columns).select(
        *raw_columns,
        F.col("file_path").alias("source_file"),
        F.col("modified_ts").alias("source_modified_ts"),
        F.col("size_bytes").alias("source_size"),
        "input_role",
        "environment",
    )


def source_file_identities(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Each listed file version that has lines, with its identity and line count."""
    return file_line_counts(rows).join(landed, "file_id", "inner").select(
        "file_id",
        F.col("file_path").alias("source_file"),
        F.col("modified_ts").alias("source_modified_ts"),
        F.col("size_bytes").alias("source_size"),
        "input_role",
        "environment",
        "line_count",
    )


def header_names(header: str = "header"):
    return F.split(F.col(header), ",", -1)


def file_header_check(landed: DataFrame, required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Compare each file's header with the required columns, names compared exactly."""
    req = F.array(*[F.lit(c) for c in required])
    names = header_names()
    empty = F.col("header").isNull()
    missing = F.when(empty, F.array_sort(req)).otherwise(F.array_sort(F.array_except(req, names)))
    extra = F.when(empty, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_except(names, req)))
    reordered = (
        ~empty
        & (F.size(names) == len(required))
        & (F.size(F.array_distinct(names)) == len(required))
        & (F.size(F.array_except(req, names)) == 0)
        & (names != req)
    )
    return landed.select(
        "file_id",
        F.col("file_path").alias("source_file"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        F.coalesce(reordered, F.lit(False)).alias("reordered"),
        empty.alias("empty_file"),
    )


def _zero_byte_files(spark: SparkSession, path: str) -> DataFrame:
    """Zero-byte files under ``path``, which file scans skip but the listing must keep.

    Uses the file system's recursive listing (file metadata only, as Spark's own file
    index does) and keeps just the empty files."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        if st.getLen() == 0 and not st.getPath().getName().startswith((".", "_")):
            empty.append((st.getPath().toString(), st.getModificationTime()))
    return spark.createDataFrame(empty, "file_path string, mtime bigint").select(
        "file_path", F.timestamp_millis("mtime").alias("modified_ts"), F.lit(0).cast("bigint").alias("size_bytes")
    )


def read_csv_landing(
    spark: SparkSession,
    path: str,
    environment: str,
    input_role: str,
    raw_columns: Sequence[str] = REQUIRED_RAW_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Build ``(landed_files, customer_rows)`` from headered CSV files under ``path``.

    Every field is found by its name's place in the header of its own file, so files may order
    their columns differently. Fields are text: white space is kept, an empty field is NULL and
    a column a file lacks is NULL. ``header`` lists the names without quotes. Fields in quotes
    may hold commas, quotes and line breaks.
    """
    records = csv_records(spark, path)
    heads = headers(records)
    files = (
        spark.read.format("binaryFile").load(path)
        .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_ts"),
                F.col("length").alias("size_bytes"))
        .unionByName(_zero_byte_files(spark, path))
    )
    file_id = F.xxhash64(*FILE_IDENTITY).alias("file_id")
    listing = files.join(heads, list(FILE_IDENTITY), "left").select(
        file_id, *FILE_IDENTITY, F.lit(input_role).alias("input_role"), F.lit(environment).alias("environment"),
        F.array_join("names", ",").alias("header"),
    )
    return listing, by_name(records, heads, raw_columns).select(file_id, *raw_columns)
