"""Broadcast a side only where its size has a fixed bound; every other join is left to the
planner, which decides by the stored size or, at run time, by the measured one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size has a fixed bound by construction (one row per
    feature, per threshold, per score bucket)."""
    return F.broadcast(df)

