"""Cut lineage through the shared checkpoint folder, so that lost executors cost a reread
and not a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modelyard.sources.lake import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written to the session's checkpoint directory and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
