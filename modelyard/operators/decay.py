"""Alarms for metrics that keep getting worse, with a known rate of false ones.

Each new value is ranked among those before it. As long as a metric varies only by chance, the
rank is evenly spread, and evidence that is multiplied by ``0.5 / sqrt(rank share)`` doesn't grow
on average. So it reaches ALARM by chance no more than once in ALARM batches, without any
assumption about how the values are distributed.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

ALARM = 100.0


def evidence(badness: Iterable[float], alarm: float = ALARM) -> Iterator[tuple[float, float, bool]]:
    """(rank share, evidence, alarm) of each value; higher is worse. It starts anew after an alarm."""
    seen: list[float] = []
    held = 1.0
    for n, x in enumerate(badness, 1):
        insort(seen, x)
        share = (n - bisect_left(seen, x)) / n
        held = max(1.0, held) * 0.5 / math.sqrt(share)
        yield share, held, held >= alarm
        if held >= alarm:
            held = 1.0


def decay_alarms(values: DataFrame, series: Sequence[str], order: Sequence[str], value: str, higher_is_worse: Sequence[str] = (), metric: str = "metric") -> DataFrame:
    """``values`` with ``seq``, ``rank_share``, ``evidence`` and ``alarm``. A series, one value per
    batch, is worked through in one task. Metrics named in ``higher_is_worse`` are bad when high."""
    schema = StructType([
        *values.schema.fields, StructField("seq", IntegerType()), StructField("rank_share", DoubleType()),
        StructField("evidence", DoubleType()), StructField("alarm", BooleanType()),
    ])
    worse = set(higher_is_worse)

    def follow(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in order])
        sign = 1 if table[metric][0].as_py() in worse else -1
        shares, held, alarms = zip(*evidence(sign * x for x in table[value].to_pylist()))
        columns = [pa.array(range(1, len(table) + 1), pa.int32()), pa.array(shares), pa.array(held), pa.array(alarms)]
        return pa.Table.from_arrays([*table.columns, *columns], names=schema.names)

    return values.groupBy(*series).applyInArrow(follow, schema)
