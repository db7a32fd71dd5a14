"""Groups of rows, described by as few conditions as possible, in which decisions are often wrong.

The search goes from single conditions to longer combinations. A combination is only extended
while it holds enough rows and isn't weak itself: a smaller group can't hold more rows, and a
longer description of a weak group says nothing new. The rows are first counted by their traits,
so each step works on the combinations that occur, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.sources.lake import stored


def weak_segments(rows: DataFrame, group: str, traits: Sequence[str], correct: Column, least_rows: int, least_accuracy: float) -> DataFrame:
    """(group, segment, n, accuracy): segments with at least ``least_rows`` rows of which fewer
    than ``least_accuracy`` are ``correct``, without those that a part of their conditions makes
    weak already. ``segment`` joins its ``column=value`` conditions in the order of ``traits``.
    A NULL trait meets no condition."""
    cells = stored(
        rows.groupBy(group, *traits).agg(F.count(F.lit(1)).alias("rows"), F.count_if(correct).alias("right"))
        .select(
            group, "rows", "right", F.monotonically_increasing_id().alias("cell"),
            F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in traits]).alias("conditions"),
        )
    )
    # Segments to extend, once for each cell they hold; ``last`` is the place of their last condition.
    growing = cells.select(group, "cell", F.array().cast("array<string>").alias("segment"), F.lit(0).alias("last"))
    found = None
    for _ in traits:
        longer = (
            growing.join(cells, [group, "cell"])
            .select(group, "cell", "segment", "rows", "right", "last", F.posexplode("conditions").alias("at", "condition"))
            .filter("at >= last AND condition IS NOT NULL")
            .select(group, "cell", F.array_append("segment", F.col("condition")).alias("segment"), (F.col("at") + 1).alias("last"), "rows", "right")
        )
        sizes = longer.groupBy(group, "segment").agg(F.sum("rows").alias("n"), F.sum("right").alias("right")).filter(F.col("n") >= least_rows)
        if found is not None:
            sizes = _without_known(sizes, found, group)
        sizes = stored(sizes.withColumn("accuracy", F.col("right") / F.col("n")))
        weak = sizes.filter(F.col("accuracy") < least_accuracy).select(group, "segment", "n", "accuracy")
        found = weak if found is None else found.union(weak)
        going_on = sizes.filter(F.col("accuracy") >= least_accuracy).select(group, "segment")
        growing = stored(longer.select(group, "cell", "segment", "last").join(going_on, [group, "segment"]).select(group, "cell", "segment", "last"))
        if growing.isEmpty():
            break
    return found.select(group, F.array_join("segment", " & ").alias("segment"), "n", "accuracy")


def _without_known(sizes: DataFrame, found: DataFrame, group: str) -> DataFrame:
    """The segments that don't meet all conditions of a weak one."""
    weak = found.select(group, F.col("segment").alias("weak"), F.explode("segment").alias("condition"))
    met = sizes.select(group, "segment", F.explode("segment").alias("condition")).join(weak, [group, "condition"])
    covered = met.groupBy(group, "segment", "weak").agg(F.count(F.lit(1)).alias("met")).filter(F.col("met") == F.size("weak"))
    return sizes.join(covered.select(group, "segment").distinct(), [group, "segment"], "left_anti")
