"""Probabilities corrected to the rates that were observed, without changing their order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from modelyard.operators.curves import score_points


def pool_violators(positives: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(first, last, positives, rows) of the pieces that the rising least-squares fit is flat on:
    neighbours are pooled for as long as the rate doesn't rise."""
    pieces: list[tuple[int, int, int, int]] = []
    for i, (p, n) in enumerate(zip(positives.tolist(), rows.tolist())):
        piece = (i, i, p, n)
        while pieces and pieces[-1][2] * piece[3] >= piece[2] * pieces[-1][3]:
            first, _, before, count = pieces.pop()
            piece = (first, i, piece[2] + before, piece[3] + count)
        pieces.append(piece)
    return pieces


def recalibration(rows: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group, the pieces of the rising step function that is closest to the labels: ``piece``
    (1, 2, ...), ``from_score``, ``to_score``, ``n`` and ``calibrated_probability``.

    ``score`` holds probabilities rounded to six decimals. Rows are counted by score before they
    are shuffled, so a group comes to one task as a million and one counts at most."""
    group = list(group)
    points = score_points(rows, group, score, label)
    schema = StructType([
        *[points.schema[c] for c in group], StructField("piece", IntegerType()), StructField("from_score", DoubleType()),
        StructField("to_score", DoubleType()), StructField("n", LongType()), StructField("calibrated_probability", DoubleType()),
    ])

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("s")
        scores, pos, neg = (table[c].to_numpy() for c in ("s", "pos", "neg"))
        found = pool_violators(pos, pos + neg)
        first, last, positives, n = (np.array(c) for c in zip(*found))
        names = [pa.array([k.as_py()] * len(found), k.type) for k in key]
        return pa.Table.from_arrays(
            [*names, pa.array(np.arange(1, len(found) + 1, dtype=np.int32)), pa.array(scores[first]), pa.array(scores[last]), pa.array(n), pa.array(positives / n)],
            names=schema.names,
        )

    return points.groupBy(*group).applyInArrow(fit, schema)
