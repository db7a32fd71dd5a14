"""The split between rows to learn from and rows held out, and bounded samples to fit on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
#: Parts of a label that are cut to size before they meet.
SPLITS = 64


def is_held_out(key: str) -> Column:
    """True for about a fifth of the keys, by a checksum of the key as text; false without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def to_learn_from(rows: DataFrame, key: str, label: str) -> DataFrame:
    """The rows that have a label and aren't held out."""
    return rows.filter(F.col(label).isNotNull() & ~is_held_out(key))


def sample_per_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """(key, label): at most ``most`` distinct keys to learn from for each label, the same ones on
    every run: those with the smallest hash. Held-out rows and NULL labels are left out.

    A label's keys are first cut in SPLITS parts at once, so one task sees a bounded number."""
    keys = to_learn_from(rows, key, label).select(key, label).distinct().withColumn("_hash", F.xxhash64(key))
    for part in ([label, F.pmod("_hash", F.lit(SPLITS))], [label]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy("_hash", key))
        keys = keys.withColumn("_place", place).filter(F.col("_place") <= most).drop("_place")
    return keys.drop("_hash")
