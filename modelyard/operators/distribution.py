"""How far the whole distribution of a feature has moved, from summaries that can be merged.

A summary of a group of rows holds, for each feature, QUANTILES values at evenly spaced ranks.
It has that size however many rows there are, and each task adds up its own rows first. The
share of rows at or below any value is known from it to within ERROR. Summaries of several parts
are merged without reading their rows again; each merge adds half a rank step to the error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from modelyard.functions.features import bucketize
from modelyard.spec import FEATURES

QUANTILES, ACCURACY = 500, 2_000
ERROR = 0.5 / QUANTILES + 1 / ACCURACY
ALL = "all"


def with_segments(rows: DataFrame) -> DataFrame:
    """Each row once for all rows together and once for its tenure bucket."""
    return rows.withColumn("segment", F.explode(F.array(F.lit(ALL), bucketize("tenure"))))


def _ordered(feature: str) -> Column:
    """The value as a number that sorts as it should: NaN after every other one."""
    x = F.col(feature).cast("double")
    return F.when(F.isnan(x), F.lit(float("inf"))).when(x == float("inf"), F.lit(float(np.finfo(float).max))).otherwise(x)


def summaries(rows: DataFrame, group: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """(group, feature, summarised_rows, quantiles): one summary per group and feature. NULL
    values are left out."""
    ranks = F.array(*[F.lit((k + 0.5) / QUANTILES) for k in range(QUANTILES)])
    wide = rows.groupBy(*group).agg(*[
        F.struct(F.lit(f).alias("feature"), F.count(f).alias("summarised_rows"), F.percentile_approx(_ordered(f), ranks, ACCURACY).alias("quantiles")).alias(f"f{i}")
        for i, f in enumerate(features)
    ])
    return wide.select(*group, F.inline(F.array(*[f"f{i}" for i in range(len(features))]))).filter("quantiles IS NOT NULL")


def merged(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """The summary of each group's parts together; a group has one row per part."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows = table["summarised_rows"].to_numpy()
        values = np.concatenate([np.asarray(q) for q in table["quantiles"].to_pylist()])
        weights = np.repeat(rows / QUANTILES, QUANTILES)
        order = np.argsort(values, kind="stable")
        reached = np.cumsum(weights[order]) / weights.sum()
        at = np.searchsorted(reached, (np.arange(QUANTILES) + 0.5) / QUANTILES - 1e-12)
        return pa.Table.from_arrays(
            [*[pa.array([k.as_py()], k.type) for k in key], pa.array([int(rows.sum())], pa.int64()), pa.array([values[order][np.minimum(at, len(values) - 1)].tolist()], pa.list_(pa.float64()))],
            names=[*group, "summarised_rows", "quantiles"],
        )

    whole = StructType([*[parts.schema[c] for c in group], StructField("summarised_rows", LongType()), StructField("quantiles", ArrayType(DoubleType()))])
    return parts.select(*whole.names).groupBy(*group).applyInArrow(merge, whole)


def greatest_gap(a: np.ndarray, b: np.ndarray) -> float:
    """The greatest difference between the shares of two summaries at or below any value."""
    at = np.concatenate((a, b))
    return float(np.abs(np.searchsorted(a, at, side="right") / len(a) - np.searchsorted(b, at, side="right") / len(b)).max())


def distances(current: DataFrame, reference: DataFrame, on: Sequence[str]) -> DataFrame:
    """``current`` summaries that have one in ``reference`` with equal ``on`` columns, with
    ``distance``: the greatest difference between both distributions at any value, from 0 to 1.
    It is off by no more than the sum of both errors."""
    pairs = current.join(reference.select(*on, F.col("quantiles").alias("reference")), list(on))
    kept = [f for f in pairs.schema.fields if f.name not in ("quantiles", "reference")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [[np.asarray(q) for q in batch.column(name).to_pylist()] for name in ("quantiles", "reference")]
            gaps = pa.array([greatest_gap(a, b) for a, b in zip(*both)], pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], gaps], names=[*[f.name for f in kept], "distance"])

    return pairs.mapInArrow(run, StructType([*kept, StructField("distance", DoubleType())]))
