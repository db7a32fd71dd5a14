"""Versioned batch tables and append-only history tables on a shared file system.

Layout under one root::

    <layer>/<environment>/batches/<batch_id>/v=<n>/     one directory per write of a batch
    history/<table>/                                   append-only Parquet tables

A batch write never touches other batches and never replaces files in place: it goes to
the next ``v=<n>`` directory, and readers take the newest version that carries Spark's
``_SUCCESS`` marker. That gives "replace the batch" semantics, keeps earlier versions for
lineage, and lets a reader pin the exact version it scored. One writer per job is
assumed, as with the scheduled jobs that use it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.spec import BATCH_ID_PATTERN

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def validate_batch_id(batch_id: str) -> str:
    """A batch id is a path component: it must fully match the pattern and not be . or .."""
    if not isinstance(batch_id, str) or not re.fullmatch(BATCH_ID_PATTERN, batch_id) or batch_id in (".", ".."):
        raise ValueError(f"invalid batch_id {batch_id!r}: must fully match {BATCH_ID_PATTERN} and not be . or ..")
    return batch_id


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to: the session's checkpoint directory, else its
    warehouse directory. On a cluster a warehouse on the driver's own disk is refused,
    because executors could not read what others wrote there."""
    sc = spark.sparkContext
    cp = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        return cp.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not sc.master.startswith("local") and re.match(r"(file:|/)", warehouse):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return warehouse.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; when none is set, a ``checkpoints`` folder
    under the warehouse directory is set and returned."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str = "modelyard") -> str:
    """A fresh, uniquely named folder under :func:`shared_root`."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


#: Per open :func:`temporary_tables` block, the folders that :func:`stored` has written in it.
_temporary: list[list[str]] = []


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back. Several readers then share
    one computation, a lost executor costs a reread, and the planner knows the real size."""
    path = new_workspace(df.sparkSession, "stored")
    if _temporary:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """A block at whose end the tables that :func:`stored` wrote in it are deleted. What the
    block is for must have been written elsewhere by then."""
    folders: list[str] = []
    _temporary.append(folders)
    try:
        yield
    finally:
        _temporary.remove(folders)
        for folder in folders:
            path, fs = hadoop_path(spark, folder)
            fs.delete(path, True)


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Lake:
    """Batch layers and history tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers ------------------------------------------------------------
    def _fs_path(self, path: str):
        return hadoop_path(self.spark, path)

    def exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- versioned batches ----------------------------------------------------------------
    def batch_path(self, layer: str, environment: str, batch_id: str) -> str:
        return f"{self.root}/{layer}/{environment}/batches/{validate_batch_id(batch_id)}"

    def versions(self, layer: str, environment: str, batch_id: str) -> list[int]:
        """Committed versions of one batch, oldest first."""
        base = self.batch_path(layer, environment, batch_id)
        out = []
        for name in self._children(base):
            m = _VERSION_DIR.match(name)
            if m and self.exists(f"{base}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def batch_ids(self, layer: str, environment: str) -> list[str]:
        return sorted(self._children(f"{self.root}/{layer}/{environment}/batches"))

    def write_batch(self, df: DataFrame, layer: str, environment: str, batch_id: str) -> int:
        """Write ``df`` as the next version of one batch and return that version.

        The first write of a batch is version 0."""
        base = self.batch_path(layer, environment, batch_id)
        existing = [int(m.group(1)) for m in map(_VERSION_DIR.match, self._children(base)) if m]
        version = max(existing) + 1 if existing else 0
        df.write.mode("errorifexists").parquet(f"{base}/v={version}")
        return version

    def read_batch(self, layer: str, environment: str, batch_id: str, version: int | None = None) -> tuple[DataFrame, int]:
        """Read the newest committed version of a batch, or the pinned one."""
        have = self.versions(layer, environment, batch_id)
        if not have:
            raise FileNotFoundError(f"no committed {layer} batch {batch_id!r} in {environment}")
        if version is None:
            version = have[-1]
        elif version not in have:
            raise FileNotFoundError(f"{layer} batch {batch_id!r} has no version {version}")
        base = self.batch_path(layer, environment, batch_id)
        return self.spark.read.parquet(f"{base}/v={version}"), version

    # -- history tables -------------------------------------------------------------------
    def history_path(self, table: str) -> str:
        return f"{self.root}/history/{table}"

    def has_history(self, table: str) -> bool:
        return self.exists(f"{self.history_path(table)}/_SUCCESS")

    def append_history(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.history_path(table))

    def read_history(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a history table; a missing table is empty when a schema is given, else an error."""
        if self.has_history(table):
            return self.spark.read.parquet(self.history_path(table))
        if schema is None:
            raise FileNotFoundError(f"history table {table!r} does not exist")
        return self.spark.createDataFrame([], schema)

    def seed_history(self, tables: dict[str, DataFrame]) -> None:
        """Start history tables from existing records (for a new lake over old history)."""
        for name, df in tables.items():
            if not self.has_history(name):
                self.append_history(df, name)
