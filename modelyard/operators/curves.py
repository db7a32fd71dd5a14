"""Exact ranking metrics (ROC-AUC, step average precision, trapezoid PR area), their
cheap estimate, threshold decisions and sweeps, for any number of groups at once.

Score curve without a global window
-----------------------------------
Rows are first reduced to one row per (group, distinct score) with positive and
negative counts (a partial aggregate). Scores are probabilities rounded to six
decimals, so a group has at most 1,000,001 distinct scores however many rows it has.
Each score falls in one of ``bins`` equal-width buckets; bucket totals (at most
``bins + 1`` rows per group) are prefix-summed in descending order, and a window
partitioned by (group, bucket) adds the within-bucket running sum. No task ever holds
more than one bucket of one group, so a group holding a third of all rows still spreads
over ``bins`` tasks.

For each distinct score v: ``pos``, ``neg``; ``tp_gt``/``fp_gt`` count rows scored
strictly above v; ``tp_ge = tp_gt + pos`` and ``fp_ge = fp_gt + neg``.

* ROC-AUC = Σ neg·(tp_gt + pos/2) / (P·N)            (ties count half)
* AP      = Σ (pos/P)·tp_ge/(tp_ge + fp_ge)           (step sum)
* PR area = Σ (pos/P)·(prec_ge + prec_gt)/2, with prec_gt = prec_ge at the top score
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def rounded_score(probability: str | Column, decimals: int = SCORE_DECIMALS) -> Column:
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.round(p, decimals)


def _bucket(score: Column, bins: int) -> Column:
    return F.least(F.greatest(F.floor(score * F.lit(bins)), F.lit(0)), F.lit(bins)).cast("int")


def score_points(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Positive and negative counts per (group, distinct score); partial-aggregated."""
    return df.groupBy(*group, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def score_curve(df: DataFrame, group: Sequence[str], score: str, label: str, bins: int = 1000) -> DataFrame:
    """One row per (group, distinct score) with pos, neg, tp_gt, fp_gt, P and N."""
    group = list(group)
    pts = score_points(df, group, score, label).withColumn("b", _bucket(F.col("s"), bins))
    totals = pts.groupBy(*group, "b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    above = Window.partitionBy(*group).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        *group,
        "b",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("bpos").over(whole).alias("P"),
        F.sum("bneg").over(whole).alias("N"),
    )
    within = Window.partitionBy(*group, "b").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    # Rows that are scored several times are more than the planner expects from their table; it
    # would send all points through the driver. Both sides are dealt out by bucket instead.
    return (
        pts.join(offsets.hint("shuffle_hash"), [*group, "b"], "inner")
        .withColumn("tp_gt", F.col("pos_above") + F.coalesce(F.sum("pos").over(within), F.lit(0)))
        .withColumn("fp_gt", F.col("neg_above") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
        .select(*group, "s", "pos", "neg", "tp_gt", "fp_gt", "P", "N")
    )


def curve_metrics(curve: DataFrame, group: Sequence[str]) -> DataFrame:
    """positives, negatives, roc_auc, average_precision and pr_auc per group; areas are
    NULL when a class is absent."""
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp_gt, fp_gt = F.col("tp_gt").cast("double"), F.col("fp_gt").cast("double")
    tp_ge, fp_ge = tp_gt + pos, fp_gt + neg
    prec_ge = tp_ge / (tp_ge + fp_ge)
    prec_gt = F.when(tp_gt + fp_gt > 0, tp_gt / (tp_gt + fp_gt)).otherwise(prec_ge)
    agg = curve.groupBy(*group).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(neg * (tp_gt + pos / 2)).alias("roc_num"),
        F.sum(F.when(F.col("pos") > 0, pos * prec_ge).otherwise(F.lit(0.0))).alias("ap_num"),
        F.sum(F.when(F.col("pos") > 0, pos * (prec_ge + prec_gt) / 2).otherwise(F.lit(0.0))).alias("pr_num"),
    )
    P, N = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return agg.select(
        *group,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((P > 0) & (N > 0), F.col("roc_num") / (P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("ap_num") / P).alias("average_precision"),
        F.when(P > 0, F.col("pr_num") / P).alias("pr_auc"),
    )


def ranking_metrics(
    df: DataFrame, group: Sequence[str], probability: str, label: str, bins: int = 1000
) -> DataFrame:
    """Exact metrics of ``probability`` (rounded to six decimals) against ``label``."""
    scored = df.select(*group, rounded_score(probability).alias("_s"), F.col(label).alias("_y"))
    return curve_metrics(score_curve(scored, group, "_s", "_y", bins), group)


def approx_roc_auc(df: DataFrame, group: Sequence[str], probability: str, label: str) -> DataFrame:
    """ROC-AUC from a histogram of the scores rounded to six decimals.

    However many rows a group has, at most a million and one score buckets leave its map
    tasks' partial counts, and only these are ordered. A positive and a negative in one
    bucket count half, so scores that differ only beyond the sixth decimal are the error.
    """
    group = list(group)
    hist = df.select(*group, rounded_score(probability).alias("_s"), F.col(label).alias("_y")).groupBy(*group, "_s").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    above = Window.partitionBy(*group).orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, -1)
    areas = hist.withColumn("pos_gt", F.coalesce(F.sum("pos").over(above), F.lit(0))).groupBy(*group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("pos_gt") + F.col("pos") / 2)).alias("_area"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return areas.select(*group, "positives", "negatives", F.when(pairs > 0, F.col("_area") / pairs).alias("approx_roc_auc"))


def confusion_counts(df: DataFrame, group: Sequence[str], prediction: str, label: str) -> DataFrame:
    p, y = F.col(prediction), F.col(label)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p == y).alias("correct"),
        F.count_if(p == 1).alias("predicted_positive"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = tp.cast("double") / F.greatest(tp + fp, F.lit(1))
    recall = tp.cast("double") / F.greatest(tp + fn, F.lit(1))
    f1 = F.lit(2.0) * precision * recall / F.greatest(precision + recall, F.lit(1e-12))
    return precision, recall, f1


def threshold_metrics(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """accuracy, positive rate, precision, recall and F1 from confusion counts."""
    n = F.col("n").cast("double")
    precision, recall, f1 = precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select(
        *group,
        (F.col("correct") / n).alias("accuracy"),
        (F.col("predicted_positive") / n).alias("positive_rate"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def decide(probability: str | Column, threshold: float) -> Column:
    """1 when the probability is at least the threshold, else 0."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def f1_at(df: DataFrame, group: Sequence[str], probability: str, label: str, threshold: float = 0.5) -> DataFrame:
    counts = confusion_counts(df.withColumn("_pred", decide(probability, threshold)), group, "_pred", label)
    return threshold_metrics(counts, group).select(*group, "f1")


def threshold_sweep(
    df: DataFrame, group: Sequence[str], probability: str, label: str, thresholds: Sequence[float]
) -> DataFrame:
    """Confusion counts and quality at every threshold in one aggregation pass.

    Each threshold contributes four conditional counts to a single grouped aggregate;
    the per-group result is then unpivoted to one row per threshold."""
    s, y = rounded_score(probability), F.col(label)
    aggs = []
    for i, u in enumerate(thresholds):
        hit = s >= F.lit(float(u))
        aggs += [
            F.count_if(hit & (y == 1)).alias(f"tp{i}"),
            F.count_if(hit & (y == 0)).alias(f"fp{i}"),
            F.count_if(~hit & (y == 1)).alias(f"fn{i}"),
            F.count_if(~hit & (y == 0)).alias(f"tn{i}"),
        ]
    wide = df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(u)).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tn{i}").alias("tn"),
            )
            for i, u in enumerate(thresholds)
        ]
    )
    long = wide.select(*group, "rows", F.inline(rows))
    precision, recall, f1 = precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))
    return long.select(
        *group,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        ((F.col("tp") + F.col("fp")) / F.col("rows").cast("double")).alias("positive_rate"),
    )


def calibration(df: DataFrame, group: Sequence[str], probability: str, label: str, bins: int = 10) -> DataFrame:
    """Predicted against observed positive rate per probability bin: bin k holds
    probabilities in [k/bins, (k+1)/bins), the top bin also 1.0. One grouped aggregate."""
    p = F.col(probability)
    b = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return df.groupBy(*group, b.alias("decile")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"),
    )
