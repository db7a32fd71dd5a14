"""Check any dataset against a contract that is itself data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.normalize import strip_spaces


@dataclass(frozen=True)
class DataContract:
    """What a dataset promises: its columns, its key, the texts a column may hold (trimmed,
    in any case) and the least value of a number."""

    dataset: str
    required: Sequence[str]
    key: str
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    minimums: Mapping[str, float] = field(default_factory=dict)


def _plain(column: str) -> Column:
    return F.lower(strip_spaces(F.col(column).cast("string")))


def contract_violations(df: DataFrame, contract: DataContract) -> DataFrame:
    """(dataset, rule, column_name, violations, passed, accepted), one row per rule.

    A missing column breaks its own rule and counts as NULL in the others; NULL breaks the
    domain and minimum rules. Keys conflict if their rows differ in another required column.
    """
    named = {contract.key, *contract.required, *contract.domains, *contract.minimums}
    absent = sorted(named - set(df.columns))
    df = df.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else df
    broken = {("key", contract.key): F.col(contract.key).isNull() | (_plain(contract.key) == "")}
    for c, texts in contract.domains.items():
        broken["domain", c] = ~F.coalesce(_plain(c).isin([t.strip(" ").lower() for t in texts]), F.lit(False))
    for c, least in contract.minimums.items():
        value = F.col(c).try_cast("double")
        broken["minimum", c] = ~F.coalesce((value >= least) & ~F.isnan(value) & (value < float("inf")), F.lit(False))
    counts = df.agg(*[F.count_if(b).alias(f"n{i}") for i, b in enumerate(broken.values())])
    listed = [F.struct(F.lit("required").alias("rule"), F.lit(c).alias("column_name"), F.lit(int(c in absent)).cast("bigint").alias("violations")) for c in contract.required]
    listed += [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("violations")) for i, (r, c) in enumerate(broken)]
    others = [(_plain(c) if c in contract.domains else F.col(c)).alias(c) for c in contract.required if c != contract.key]
    payload = F.struct(*others) if others else F.lit(0)
    # Copies agree exactly if the least and the greatest of them are equal.
    conflicts = (
        df.filter(F.col(contract.key).isNotNull())
        .groupBy(contract.key).agg(F.min(payload).alias("a"), F.max(payload).alias("b"))
        .agg(F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("violations"))
        .select(F.lit("conflict").alias("rule"), F.lit(contract.key).alias("column_name"), "violations")
    )
    rules = counts.select(F.inline(F.array(*listed))).unionByName(conflicts)
    return rules.select(
        F.lit(contract.dataset).alias("dataset"), "rule", "column_name", "violations", (F.col("violations") == 0).alias("passed")
    ).withColumn("accepted", F.min("passed").over(Window.partitionBy("dataset")))
