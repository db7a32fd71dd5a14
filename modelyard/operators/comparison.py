"""Whether one model ranks the same rows better than another, or only by chance.

A row's placement is the share of rows with the other label that its score is on the right side
of. The mean placement is the ROC-AUC, and how much the difference of two placements varies from
row to row gives the standard error of the difference of two ROC-AUCs (DeLong's estimate). Ranks
come from the score curve, so no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.curves import score_curve


def placements(curve: DataFrame) -> DataFrame:
    """The curve's groups and scores with ``of_positive`` and ``of_negative``, the placements of
    rows with each label that have this score. Equal scores count half."""
    return curve.withColumns({
        "of_positive": (F.col("N") - F.col("fp_gt") - F.col("neg") / 2) / F.nullif("N", F.lit(0)),
        "of_negative": (F.col("tp_gt") + F.col("pos") / 2) / F.nullif("P", F.lit(0)),
    }).drop("pos", "neg", "tp_gt", "fp_gt", "P", "N")


def compare_rankings(rows: DataFrame, group: Sequence[str], score: str, other: str, label: str, z: float = 1.96) -> DataFrame:
    """Per group: positives, negatives, ``delta_roc_auc`` (of ``score`` minus that of ``other``),
    its ``standard_error``, and ``real_loss``, whether it lies below zero by more than chance
    explains. The last three are NULL with fewer than two rows of either label."""
    group = list(group)
    points = rows.groupBy(*group, F.col(score).alias("s"), F.col(other).alias("o"), F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("w"))
    ours, theirs = (
        placements(score_curve(rows, group, c, label)).withColumnsRenamed({"s": name, "of_positive": f"{name}_positive", "of_negative": f"{name}_negative"})
        for c, name in ((score, "s"), (other, "o"))
    )
    gap = F.when(F.col("y") == 1, F.col("s_positive") - F.col("o_positive")).otherwise(F.col("s_negative") - F.col("o_negative"))
    by_label = (
        points.join(ours, [*group, "s"]).join(theirs, [*group, "o"]).withColumn("gap", gap)
        .groupBy(*group, "y").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("gap")).alias("total"), F.sum(F.col("w") * F.col("gap") ** 2).alias("squares"))
        .withColumn("part", F.greatest((F.col("squares") - F.col("total") ** 2 / F.col("n")) / F.nullif(F.col("n") - 1, F.lit(0)), F.lit(0.0)) / F.col("n"))
    )
    is_positive = F.col("y") == 1
    both = by_label.groupBy(*group).agg(
        F.sum(F.when(is_positive, F.col("n")).otherwise(0)).alias("positives"),
        F.sum(F.when(is_positive, 0).otherwise(F.col("n"))).alias("negatives"),
        F.sum(F.when(is_positive, F.col("total") / F.col("n"))).alias("delta"),
        F.sqrt(F.sum("part")).alias("error"),
    )
    enough = (F.col("positives") >= 2) & (F.col("negatives") >= 2)
    return both.select(
        *group, "positives", "negatives",
        F.when(enough, F.col("delta")).alias("delta_roc_auc"),
        F.when(enough, F.col("error")).alias("standard_error"),
        F.when(enough, F.col("delta") + z * F.col("error") < 0).alias("real_loss"),
    )
