"""Groups of spelling variants: frequent words that differ in one character.

Every word gets an end mark and is turned around each of its characters, which then stands last
(a permuterm index). In sorted order, words that agree but for that character lie side by side,
together with the word that lacks it. So one sort finds all replaced, added and lost characters,
and a group can't outgrow the alphabet. Words travel as their place in the order of frequency,
whatever their length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.arrow_text import quoted
from modelyard.llm.checkpoints import checkpointed

#: Letters A-Z and U+00C0 to U+00FF, in UTF-8 and after A-Z became a-z.
RUN = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")
END = "$"
#: Longer turned words are sorted by their checksum.
LONGEST_KEY = 64
#: Distinct words that a task counts before it passes them on.
HELD = 200_000


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): words of at least ``shortest`` letters that stand at least ``least`` times in
    all texts together. Only A-Z count as lower case; NULL texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words, n = pa.array(list(count), pa.binary()).cast(pa.string()), pa.array(list(count.values()), pa.int64())
            count.clear()
            return pa.RecordBatch.from_arrays([words, n], names=["word", "n"])

        for batch in batches:
            for t in batch.column(0).cast(pa.binary()):
                count.update(RUN.findall((t.as_py() or b"").lower()))
                if len(count) > HELD:
                    yield flush()
        yield flush()

    counted = docs.select(F.col(quoted(text))).mapInArrow(run, "word string, n long")
    return (
        counted.filter(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    )


def _turned(words: DataFrame) -> DataFrame:
    """(key, id, whole, first): each word turned around each character, without the character
    (``whole`` is false), and turned whole around each gap. ``first`` is false where the
    character before is the same, as losing either gives one word."""
    at = F.col("at")
    after = F.concat(F.expr("substring(word, at + 2)"), F.lit(END), F.expr("substring(word, 1, at)"))
    whole = F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at)"))
    short = lambda key: F.when(F.length(key) <= LONGEST_KEY, key).otherwise(F.sha2(key, 256))
    cut = words.select("word", "id", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("at"))
    gaps = words.select("word", "id", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    alone = (at == 0) | (F.expr("substring(word, at + 1, 1)") != F.expr("substring(word, at, 1)"))
    return cut.select(short(after).alias("key"), "id", F.lit(False).alias("whole"), alone.alias("first")).union(
        gaps.select(short(whole).alias("key"), "id", F.lit(True).alias("whole"), F.lit(True).alias("first"))
    )


def nearest(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for every word with a near one: how many there are, and the least id.

    ``words`` holds distinct (word, id). In a group of equal keys, all words that had a character
    taken out are near each other, and near the one whole word among them if there is one."""
    group = Window.partitionBy("key")
    order = group.orderBy("whole", "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut, lost = ~F.col("whole"), ~F.col("whole") & F.col("first")
    scanned = _turned(words).select(
        "id", "whole", "first",
        F.count(F.when(cut, 1)).over(group).alias("n_cut"),
        F.count(F.when(lost, 1)).over(group).alias("n_lost"),
        F.min(F.when(F.col("whole"), F.col("id"))).over(group).alias("whole_id"),
        F.min(F.when(cut, F.col("id"))).over(group).alias("cut_id"),
        F.nth_value(F.when(cut, F.col("id")), 2).over(order).alias("next_id"),
        F.min(F.when(lost, F.col("id"))).over(group).alias("lost_id"),
    )
    other = F.when(F.col("cut_id") == F.col("id"), F.col("next_id")).otherwise(F.col("cut_id"))
    lacking = F.when(F.col("first"), F.col("whole_id"))
    return (
        scanned.select(
            "id",
            F.when(F.col("whole"), F.col("n_lost")).otherwise(F.col("n_cut") - 1 + lacking.isNotNull().cast("long")).alias("n"),
            F.when(F.col("whole"), F.col("lost_id")).otherwise(F.least(other, lacking)).alias("best"),
        )
        .filter("n > 0").groupBy("id").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """(id, root): where the links (id, form_id) lead in the end. Each round doubles the steps
    taken, and counts at least double with every step, so six rounds reach any end."""
    now = checkpointed(links.select("id", F.col("form_id").alias("root")))
    while True:
        onward = now.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(now.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        now = moved.select("id", "root")
        if moved.filter("moved").isEmpty():
            return now


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For each word of ``counts`` (word, n; distinct words): ``form`` (the most frequent word
    that differs by one character, ties by code points; NULL unless it is at least twice as
    frequent), ``root`` (where forms lead in the end; the word itself without one), ``n``,
    ``n_near`` (how many words differ by one character) and ``form_n``.

    An empty table gives an empty result; NULL words are left out.
    """
    ordered = counts.filter("word IS NOT NULL").repartitionByRange(F.desc("n"), "word").sortWithinPartitions(F.desc("n"), "word")
    words = checkpointed(ordered.select("word", "n", F.monotonically_increasing_id().alias("id")))
    named = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = words.join(nearest(words), "id", "left").join(named, F.col("best") == F.col("form_id"), "left")
    is_form = F.col("form_n") >= 2 * F.col("n")
    found = checkpointed(near.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(is_form, F.col(c)).alias(c) for c in ("form_id", "form", "form_n")],
    ))
    roots = _last_forms(found.filter("form_id IS NOT NULL")).join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return found.join(roots, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
