"""Quality rules whose cutoffs are proven to lose few good documents, with DataFrame functions only.

Fixed limits reject very short and very repetitive texts. Beyond them, each rule compares
one share of a text (symbols, repeated lines, repeated passages, long words) with a cutoff
per language. Labelled documents decide the cutoff: it counts only if an exact binomial
test shows that the rule rejects less than its part of ``RISK`` among good documents,
with the confidence divided among all rules and languages. Where there are too few labels to show
that, the rule stays off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.arrow_text import quoted
from modelyard.llm.checkpoints import checkpointed

SPACE = " \t\n\x0b\f\r"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Share of good documents per language that all rules together may reject, and the
#: chance that this promise is broken anywhere.
RISK = 0.05
DOUBT = 0.05
#: Good documents count this many times a bad one when a cutoff is chosen among the proven ones.
COST = 10
STEPS = 50

#: Name and share (0 to 1, higher is worse) of each rule.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur at least twice.

    Windows are compared by 64-bit hashes; only texts where two agree are sorted.
    """

    def hashes(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(-1, WINDOW - 1)]))

    def covered(at: Column) -> Column:
        steps = F.aggregate(F.sequence(F.lit(1), F.size(at) - 1), F.lit(0), lambda n, k: n + F.least(F.lit(WINDOW), F.get(at, k) - F.get(at, k - 1)))
        return steps + WINDOW

    def places(s: Column) -> Column:
        def same(k, other):
            return F.coalesce(F.get(s, k)["h"] == F.get(s, other)["h"], F.lit(False))

        twice = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(twice, lambda k: F.get(s, k)["at"]))

    def count(g: Column) -> Column:
        ordered = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(let(let(ordered, places), covered))

    found = let(let(F.transform(words, lambda w: F.xxhash64(w)), hashes), count)
    return F.when(F.size(words) <= WINDOW, 0).otherwise(found).cast("long")


def measured(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """The kept columns and the counts that the rules use, over each whole text (NULL: none)."""
    clean = F.btrim(F.coalesce(F.col(quoted(text)), F.lit("")), F.lit(SPACE))
    words = F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce(F.col(quoted(text)), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    def line_counts(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    kept = [F.col(quoted(c)) for c in keep]
    symbols = F.coalesce(F.regexp_count(F.col(quoted(text)), F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")
    return docs.select(
        *kept, let(words, counts).alias("_words"), let(lines, line_counts).alias("_lines"), symbols.alias("n_symbols")
    ).select(*kept, "_words.*", "_lines.*", "n_symbols")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The exact chance of at most ``k`` successes in ``n`` trials of chance ``p``, for
    k < n * p; above that, where no test passes, 1."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), (n * F.log1p(F.lit(-p))).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j * (p / (1 - p)))
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(F.aggregate(steps, start, add, lambda acc: acc["total"])))


def proven_cutoffs(counts: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang", label: str = "quality") -> DataFrame:
    """(stratum, rule, cutoff): what each rule may reject in each stratum. A share above the
    cutoff is rejected.

    Cutoffs are tested from the loosest to the strictest, so they need no correction among
    themselves; the doubt is divided by the number of rules and strata. Among the proven
    ones, that which removes most bad documents wins, good ones counting ``COST`` times.
    """
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(F.least(F.expr(share), F.lit(1.0)) * STEPS).cast("int").alias("step")) for name, share in RULES.items()]))
    binned = checkpointed(
        counts.filter(~base_failed()).join(labels.select(key, label).filter(F.col(label).isNotNull()), key)
        .select(F.col(quoted(stratum)).alias("stratum"), F.col(label).alias("good"), rules.alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.sum(F.when(F.col("good") == 1, 1).otherwise(0)).alias("good"), F.sum(F.when(F.col("good") == 1, 0).otherwise(1)).alias("bad"))
    )
    own = Window.partitionBy("stratum", "rule")
    above = own.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    tests = len(RULES) * max(1, binned.select("stratum").distinct().count())
    return (
        binned.withColumn("all_good", F.sum("good").over(own))
        .withColumn("lost", F.sum("good").over(above))
        .withColumn("removed", F.sum("bad").over(above))
        .filter("step > 0")
        .filter(binomial_tail(F.col("all_good"), F.col("lost"), RISK / len(RULES)) <= DOUBT / tests)
        .filter(F.col("removed") > COST * F.col("lost"))
        .groupBy("stratum", "rule")
        .agg(F.max_by((F.col("step") - 1) / STEPS, F.struct(F.col("removed") - COST * F.col("lost"), "step")).alias("cutoff"))
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", stratum: str = "lang", label: str = "quality") -> DataFrame:
    """(key, counts, base_failed, kept) of every document.

    ``kept`` is false if a fixed limit or a proven cutoff rejects the document. Documents
    without a language form a stratum of their own; without labels only the fixed limits
    hold. NULL and empty texts have no words and fail. Repeated rows get a row each.
    """
    counts = checkpointed(measured(docs, text, (key, stratum)))
    cutoffs = proven_cutoffs(counts, labels, key, stratum, label)
    # A stratum has a row here only if hundreds of its documents are labelled, so this is small.
    proven = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    rejected = F.lit(False)
    for name, share in RULES.items():
        rejected = rejected | F.coalesce(F.least(F.expr(share), F.lit(1.0)) > F.col("_cutoffs")[name], F.lit(False))
    return (
        counts.join(F.broadcast(proven), F.col(quoted(stratum)).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )
