"""Files with equal content, whatever their name and the order of their lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST = ("lines", "sum_a", "sum_b")


def content_digests(rows: DataFrame, file: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(file, lines, sum_a, sum_b): the number of lines and two sums of their checksums. Equal
    lines in any order, each equally often, give equal digests; other files all but never do.

    Text is compared exactly, and NULL differs from an empty text. The sums are added up in the
    tasks that read the lines, so a huge file is one row of each."""
    fields = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in columns]

    def total(seed: str):
        return F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(20,0)"))

    return rows.groupBy(*file).agg(F.count(F.lit(1)).alias("lines"), total("a").alias("sum_a"), total("b").alias("sum_b"))


def first_of_equal(digests: DataFrame, order: Sequence[str]) -> DataFrame:
    """``digests`` with ``original``: the ``order`` columns of the first file with equal content."""
    first = digests.groupBy(*DIGEST).agg(F.min(F.struct(*order)).alias("original"))
    return digests.join(first, list(DIGEST))
