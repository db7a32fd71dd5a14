"""The raw data contract: normalise lines, find rule breaches and conflicting copies,
deduplicate, and decide per batch whether it is accepted.

Every check is a query that returns its offenders or counts; :func:`enforce_batch`
raises. All batches are checked at once: per-batch results come from one aggregation
grouped by ``batch_id``, never from a loop over batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.normalize import (
    binary_label,
    canonical_choice,
    first_upper_rest_lower,
    is_blank,
    parse_decimal,
    parse_decimal_blank_zero,
    parse_int,
    strip_spaces,
)
from modelyard.sources.landing import file_header_check

# Normalised payload fields, in the order deduplication compares them.
PAYLOAD = (
    "SeniorCitizen",
    "tenure",
    "Contract",
    "InternetService",
    "PaymentMethod",
    "TechSupport",
    "PaperlessBilling",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)

# Row rules, in reporting order; blank_total is checked after the others.
RULES = (
    "missing_key",
    "contract_domain",
    "label_domain",
    "senior_domain",
    "tenure_range",
    "monthly_range",
    "total_range",
    "blank_total",
)

# Failure reasons of a batch, in the order they are checked.
FAILURE_ORDER = ("empty", "schema", "row_rules", "blank_total", "conflicts")


class ContractError(ValueError):
    """A batch broke the data contract."""


def normalize(lines: DataFrame) -> DataFrame:
    """Add typed and normalised values next to the raw text; nothing is rejected.

    Raw columns keep their names with a ``raw_`` prefix; normalised ones take the
    contract names."""
    raw = {c: F.col(c) for c in ("customerID", *PAYLOAD)}
    return lines.withColumns(
        {
            "raw_SeniorCitizen": raw["SeniorCitizen"],
            "raw_tenure": raw["tenure"],
            "raw_Contract": raw["Contract"],
            "raw_MonthlyCharges": raw["MonthlyCharges"],
            "raw_TotalCharges": raw["TotalCharges"],
            "raw_Churn": raw["Churn"],
        }
    ).withColumns(
        {
            "Contract": canonical_choice("raw_Contract"),
            "Churn": first_upper_rest_lower("raw_Churn"),
            "SeniorCitizen": parse_int("raw_SeniorCitizen"),
            "tenure": parse_int("raw_tenure"),
            "MonthlyCharges": parse_decimal("raw_MonthlyCharges"),
            "TotalCharges": parse_decimal_blank_zero("raw_TotalCharges"),
            "total_blank": F.coalesce(is_blank("raw_TotalCharges"), F.lit(False)),
        }
    ).withColumn("churn_label", binary_label("Churn"))


def rule_conditions() -> dict[str, tuple[Column, Column]]:
    """Rule name -> (broken?, raw value reported). NULL never passes a rule."""
    c = F.col
    return {
        "missing_key": (c("customerID").isNull() | (strip_spaces("customerID") == ""), c("customerID")),
        "contract_domain": (c("Contract").isNull(), c("raw_Contract")),
        "label_domain": (~F.coalesce(c("Churn").isin("Yes", "No"), F.lit(False)), c("raw_Churn")),
        "senior_domain": (~F.coalesce(c("SeniorCitizen").isin(0, 1), F.lit(False)), c("raw_SeniorCitizen")),
        "tenure_range": (F.coalesce(c("tenure") < 0, F.lit(True)), c("raw_tenure")),
        "monthly_range": (F.coalesce(c("MonthlyCharges") < 0, F.lit(True)), c("raw_MonthlyCharges")),
        "total_range": (
            c("raw_TotalCharges").isNull() | F.coalesce(c("TotalCharges") < 0, F.lit(True)),
            c("raw_TotalCharges"),
        ),
        "blank_total": (c("total_blank") & F.coalesce(c("tenure") != 0, F.lit(True)), c("raw_TotalCharges")),
    }


def row_rule_violations(norm: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per (line, broken rule), in one narrow pass (no shuffle)."""
    conds = rule_conditions()
    hits = F.array(
        *[
            F.when(broken, F.struct(F.lit(name).alias("rule"), value.alias("raw_value")))
            for name, (broken, value) in conds.items()
        ]
    )
    return norm.select(*keep, "customerID", F.inline(F.filter(hits, lambda h: h.isNotNull())))


def rule_counts(norm: DataFrame, group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Lines, per-rule breach counts and lines with a NULL indicator source field per group,
    one aggregation."""
    conds = rule_conditions()
    flag_null = F.lit(False)
    for c in ("InternetService", "PaymentMethod", "TechSupport", "PaperlessBilling"):
        flag_null = flag_null | F.col(c).isNull()
    return norm.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(broken).alias(name) for name, (broken, _) in conds.items()],
        F.count_if(flag_null).alias("null_flag_lines"),
    )


def key_payloads(norm: DataFrame, group: Sequence[str] = ("batch_id",), order: str = "file_path") -> DataFrame:
    """Per (group, raw customerID, normalised payload): copies and the greatest file.

    The first step of a two-level aggregation: identical copies collapse map-side, so a
    hot key with many equal copies never reaches one task whole.

    ``order`` is the column that orders copies by file: the path itself, or an integer
    rank of the paths, which keeps every aggregation buffer fixed-width so Spark can use
    a hash aggregate instead of sorting the lines."""
    return norm.groupBy(*group, "customerID", *PAYLOAD).agg(
        F.count(F.lit(1)).alias("copies"), F.max(order).alias(order)
    )


def key_summary(payloads: DataFrame, group: Sequence[str] = ("batch_id",), order: str = "file_path") -> DataFrame:
    """Per (group, customerID): copies, distinct payloads and the kept copy.

    The kept copy is the greatest (file order, payload fields in order), NULL lowest,
    which is Spark's ordering of structs."""
    return payloads.groupBy(*group, "customerID").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("payloads"),
        F.max(F.struct(F.col(order).alias("file_order"), *PAYLOAD)).alias("kept"),
    )


def conflicting_duplicates(summary: DataFrame, group: Sequence[str] = ("batch_id",)) -> DataFrame:
    return summary.filter(F.col("payloads") > 1).select(*group, "customerID", "copies", "payloads")


def deduplicated(summary: DataFrame, group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per (group, customerID): the kept copy's normalised fields and the file
    order value it came from (``file_order``)."""
    return summary.select(
        *group,
        "customerID",
        *[F.col(f"kept.{c}").alias(c) for c in PAYLOAD],
        F.col("kept.file_order").alias("file_order"),
    )


def schema_failures(landed: DataFrame, files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Batches with at least one file whose header lacks a required column."""
    bad = file_header_check(landed, required).filter(F.size("missing_columns") > 0).select("file_id")
    return files.join(bad, "file_id", "left_semi").select("batch_id").distinct().withColumn("schema_failed", F.lit(True))


def batch_status(
    batches: DataFrame, counts: DataFrame, schema_failed: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """One row per batch: rows, per-rule counts, conflicting keys, passed and the first
    failed check. All inputs are one row per batch (small), joined on batch_id."""
    conflict_counts = conflicts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("conflicting_keys"))
    extra = [c for c in ("null_flag_lines",) if c in counts.columns]
    zeros = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in ("rows", *RULES, *extra)}
    out = (
        batches.select("batch_id", "environment", "input_role", "job_run_id", "ingested_ts")
        .join(counts, "batch_id", "left")
        .join(schema_failed, "batch_id", "left")
        .join(conflict_counts, "batch_id", "left")
        .withColumns(zeros)
        .withColumn("conflicting_keys", F.coalesce("conflicting_keys", F.lit(0)).cast("bigint"))
        .withColumn("schema_failed", F.coalesce("schema_failed", F.lit(False)))
    )
    other_rules = F.lit(0)
    for r in RULES:
        if r != "blank_total":
            other_rules = other_rules + F.col(r)
    first = (
        F.when(F.col("rows") == 0, F.lit("empty"))
        .when(F.col("schema_failed"), F.lit("schema"))
        .when(other_rules > 0, F.lit("row_rules"))
        .when(F.col("blank_total") > 0, F.lit("blank_total"))
        .when(F.col("conflicting_keys") > 0, F.lit("conflicts"))
    )
    return out.withColumn("first_failure", first).withColumn("passed", F.col("first_failure").isNull())


def offender_sample(conflicts: DataFrame, norm: DataFrame, k: int = 5) -> DataFrame:
    """Per batch: the k smallest conflicting keys and the distinct invalid labels.

    The top-k is a row_number filter, which Spark turns into a per-partition group limit
    before the shuffle, so a batch with many conflicts sends only k keys per task."""
    from pyspark.sql import Window

    w = Window.partitionBy("batch_id").orderBy("customerID")
    keys = (
        conflicts.filter(F.col("customerID").isNotNull())
        .select("batch_id", "customerID")
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= k)
        .groupBy("batch_id")
        .agg(F.array_sort(F.collect_list("customerID")).alias("conflict_keys"))
    )
    labels = (
        norm.filter(F.col("Churn").isNotNull() & ~F.col("Churn").isin("Yes", "No"))
        .select("batch_id", "Churn")
        .distinct()
        .groupBy("batch_id")
        .agg(F.array_sort(F.collect_list("Churn")).alias("bad_labels"))
    )
    empty = F.array().cast("array<string>")
    return keys.join(labels, "batch_id", "full").select(
        "batch_id",
        F.coalesce("conflict_keys", empty).alias("conflict_keys"),
        F.coalesce("bad_labels", empty).alias("bad_labels"),
    )


def enforce_batch(status_row) -> None:
    """Raise :class:`ContractError` naming the first failed check of one batch."""
    if status_row is None:
        raise ContractError("Silver contract failed: batch has no lines (empty)")
    if not status_row["passed"]:
        detail = ", ".join(f"{r}={status_row[r]}" for r in RULES if status_row[r])
        raise ContractError(
            f"Silver contract failed for batch {status_row['batch_id']!r}: {status_row['first_failure']}"
            + (f" ({detail})" if detail else "")
            + (f", conflicting_keys={status_row['conflicting_keys']}" if status_row["conflicting_keys"] else "")
        )
