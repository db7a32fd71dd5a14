"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

Sources share a budget of words by weight, none above a multiple of its own size. Every
document then expects ``target / size of its source`` copies. Laid end to end within the
source, these expectations form a line with a mark at every integer, moved by one random
offset; a document is taken once for each mark that falls into its stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.arrow_text import quoted
from modelyard.llm.checkpoints import checkpointed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Hash groups per size class; a source is ordered in that many parts per class at once.
SPLITS = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources weigh 3, 1 and 2 in turn, in code point order with NULL last. What a source can't
    take is shared among the others by weight: those that reach their limit first come
    first, and each knows from running sums what the sources before it leave. One row per
    source is ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reached", "place")
    limit = MOST_COPIES * F.col("source_size")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int")))
        .withColumn("reached", limit / F.col("weight"))
        .withColumn("level", (SHARE * F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                              - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest))
        # The first source that stays below its limit fixes the level of all after it.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("reached"), F.struct("reached", "place", "level"))).over(by_limit)["level"])
        .select("source", "source_size", F.when(F.col("level").isNull(), limit).otherwise(F.col("weight") * F.col("level")).cast("double").alias("target"))
    )


def _rows(docs: DataFrame, text: str, key: str, source: str) -> DataFrame:
    """``docs`` with ``_a`` and ``_b``, checksums that only rows with equal key, source and text share."""
    parts = [F.col(quoted(c)).cast("string") for c in (key, source, text)]
    marks = [p.isNull() for p in parts]
    return docs.select("*", F.xxhash64(*marks, *parts).alias("_a"), F.xxhash64(F.lit(1), *reversed(parts), *marks).alias("_b"))


def _placed(docs: DataFrame, text: str, key: str, source: str, seed: int) -> DataFrame:
    """One row per group of equal rows: ``_a``, ``_b``, id, size, source_size, target, ``rows``, and
    ``copies``, how often the mix takes them together.

    No task orders a whole source: places are counted within (source, size class, hash
    group) and moved by the running sum of the groups before. Only these small rows are
    shuffled, never the texts.
    """
    sized = checkpointed(
        _rows(docs, text, key, source)
        .select("_a", "_b", F.col(quoted(key)).alias("id"), F.col(quoted(source)).cast("string").alias("source"), word_count(F.col(quoted(text))).alias("size"))
        .groupBy("_a", "_b", "id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("split", F.pmod(F.xxhash64("_a", F.lit(seed)), F.lit(SPLITS)).cast("int"))
    )
    groups = sized.groupBy("source", "class", "split").agg(F.sum("rows").alias("documents"), F.sum(F.col("rows") * F.col("size")).alias("words"))
    rates = (
        source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("offset", F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30))
        .withColumnRenamed("source", "named")
    )
    earlier = Window.partitionBy("source").orderBy("class", "split").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        groups.withColumn("before", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
        .join(rates, F.col("source").eqNullSafe(F.col("named")))
        .select("named", F.col("class").alias("of_class"), F.col("split").alias("of_split"), "before", "source_size", "target", "rate", "offset")
    )
    within = Window.partitionBy("source", "class", "split").orderBy("_a", "_b").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("before") + F.col("place")
    taken = F.floor(place * F.col("rate") + F.col("offset")) - F.floor((place - F.col("rows")) * F.col("rate") + F.col("offset"))
    return (
        sized.withColumn("place", F.sum("rows").over(within))
        .join(placed, F.col("source").eqNullSafe(F.col("named")) & (F.col("class") == F.col("of_class")) & (F.col("split") == F.col("of_split")))
        .select("_a", "_b", "id", "size", "source_size", "target", "rows", taken.alias("copies"))
    )


def _share(number: Column) -> Column:
    """The copies of one of ``rows`` equal rows, the first being number 1."""
    return F.floor(number * F.col("copies") / F.col("rows")) - F.floor((number - 1) * F.col("copies") / F.col("rows"))


def mixture(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """(key, size, source_size, target, copies, taken): how often each document enters the mix.

    ``size`` counts words and ``taken`` is ``copies * size``. Documents are ordered by size
    class within a source, so the words taken stay close to the target: each class is taken
    at the same rate, to one document. NULL texts have size 0; a source of such texts has
    target 0 and takes none. Every row is a document of its own, also if its key is NULL or
    repeated; rows that are equal altogether share their copies evenly. Reruns agree: order
    and offset come from hashes.
    """
    placed = _placed(docs, text, key, source, seed)
    number = F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("number")
    return (
        placed.select("id", "size", "source_size", "target", "copies", "rows", number)
        .withColumn("copies", _share(F.col("number")))
        .select(F.col("id").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """The rows of the mix: each document as often as it was taken, with ``copy`` from 1
    (``copy_`` if the documents have such a column)."""
    number = "copy"
    while number in map(str.lower, docs.columns):
        number += "_"
    taken = _placed(docs, text, key, source, seed).filter("copies > 0").select("_a", "_b", "rows", "copies").alias("t")
    same = Window.partitionBy("_a", "_b").orderBy(F.lit(1))
    inner = _rows(docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), *[F.col(quoted(c)) for c in dict.fromkeys((text, key, source))]), text, key, source)
    return (
        inner.select("row", "_a", "_b").join(taken, ["_a", "_b"])
        .select("row", "rows", "copies", F.row_number().over(same).alias("place"))
        .withColumn("own", _share(F.col("place")).cast("int")).filter("own > 0")
        .select(*[F.col(f"row.{quoted(c)}").alias(c) for c in docs.columns], F.explode(F.sequence(F.lit(1), "own")).alias(number))
    )
