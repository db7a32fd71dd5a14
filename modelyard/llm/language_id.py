"""Language of a text by prediction by partial matching over its bytes.

Each language has a tree of byte contexts, up to three bytes deep, with the counts of what
followed. A byte costs the logarithm of its share in the longest known context; a byte new
to a context costs an escape and is looked up one byte shorter. The counts stay frozen, so
the cost of a text is a sum over its byte sequences, and the language that describes the
text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from modelyard.llm.arrow_text import LOWER, byte_blocks, map_texts, quoted
from modelyard.llm.held_out import sample_per_class

#: Texts per language that the trees are grown from.
FIT_ROWS = 500
ORDER = 3
UNKNOWN = "und"


def sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte with the ``ORDER`` bytes before it, as one number. Each text begins after
    line breaks, and A-Z count as lower case."""
    low = LOWER[data].astype(np.uint32)
    out = low.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(low), 10, np.uint32)
        before[back:] = low[:-back]
        for k in range(back):
            starts = offsets[:-1] + k
            before[starts[starts < offsets[1:]]] = 10
        out |= before << np.uint32(8 * back)
    return out


@dataclass
class ContextTrees:
    """The trees of all languages side by side. For each depth: the known sequences, sorted,
    with their cost in bits per language, and the known contexts with their escape cost."""

    languages: list[str]
    known: list[np.ndarray]
    cost: list[np.ndarray]
    contexts: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def grow(cls, language: np.ndarray, sequence: np.ndarray, count: np.ndarray, languages: list[str]) -> ContextTrees:
        """From the number of times each full-length sequence occurs in each language."""
        trees = cls(languages, [], [], [], [])
        for depth in range(ORDER + 1):
            known, at = np.unique(sequence & np.uint32((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            seen = np.bincount(at * len(languages) + language, count, len(known) * len(languages)).reshape(-1, len(languages))
            contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
            total = np.stack([np.bincount(of, c, len(contexts)) for c in seen.T], 1)
            kinds = np.stack([np.bincount(of, c > 0, len(contexts)) for c in seen.T], 1)
            room = np.maximum(total + kinds, 1)
            trees.contexts.append(contexts)
            trees.escape.append(np.where(total > 0, np.log2(room) - np.log2(np.maximum(kinds, 1)), 0))
            shorter = trees.bits(known, depth - 1) + trees.escape[-1][of]
            trees.known.append(known)
            trees.cost.append(np.where(seen > 0, np.log2(room)[of] - np.log2(np.maximum(seen, 1)), shorter))
        return trees

    def bits(self, sequence: np.ndarray, depth: int = ORDER) -> np.ndarray:
        """The cost of each sequence's last byte in every language."""
        if depth < 0:
            return np.full((len(sequence), len(self.languages)), 8.0)
        sequence = sequence & np.uint32((1 << 8 * (depth + 1)) - 1)
        at = np.minimum(np.searchsorted(self.known[depth], sequence), len(self.known[depth]) - 1)
        out = self.cost[depth][at]
        new = np.flatnonzero(self.known[depth][at] != sequence)
        if len(new):
            context = sequence[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[depth], context), len(self.contexts[depth]) - 1)
            escape = np.where((self.contexts[depth][at] == context)[:, None], self.escape[depth][at], 0)
            out[new] = escape + self.bits(sequence[new], depth - 1)
        return out

    def describe(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, data, offsets in byte_blocks(texts):
            some = np.flatnonzero(np.diff(offsets))
            if not len(some):
                continue
            found, at = np.unique(sequences(data, offsets), return_inverse=True)
            cost = self.bits(found)
            for k in range(len(self.languages)):
                out[first + some, k] = np.add.reduceat(cost[:, k][at], offsets[some])
        return out


def count_sequences(rows: DataFrame, text: str, label: str) -> DataFrame:
    """(label, sequence, count) over all given texts, counted in the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for name in dict.fromkeys(names.tolist()):
                for _, data, offsets in byte_blocks(batch.column(0).filter(pa.array(names == name)), 1 << 20):
                    found, count = np.unique(sequences(data, offsets), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(count.astype(np.int64))],
                        names=["label", "sequence", "n"],
                    )

    counted = rows.select(F.col(quoted(text)), F.col(label)).mapInArrow(run, "label string, sequence long, n long")
    return counted.groupBy("label", "sequence").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", label: str = "lang") -> ContextTrees | None:
    """Trees of every language among the documents to learn from (None if there is none),
    from the whole texts of at most ``FIT_ROWS`` keys each; only their counts reach the driver.
    Rows that share a key count one by one."""
    chosen = sample_per_class(docs.select(key, label), key, label, FIT_ROWS).select(key).distinct()
    rows = docs.select(key, quoted(text), label).filter(F.col(quoted(text)).isNotNull()).join(F.broadcast(chosen), key, "left_semi")
    counts = count_sequences(rows, text, label).toPandas().sort_values(["label", "sequence"])
    if not len(counts):
        return None
    languages = sorted(set(counts["label"]))
    number = counts["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    return ContextTrees.grow(number, counts["sequence"].to_numpy(np.uint32), counts["n"].to_numpy(np.float64), languages)


def detect_language(docs: DataFrame, trees: ContextTrees | None, text: str = "text", keep: tuple[str, ...] | None = ("doc_id",)) -> DataFrame:
    """``row`` (the kept columns), ``lang_pred`` and ``score`` for every row: the language
    that needs the fewest bits for the whole text, and its share if each language weighs
    2 ** -bits. A text without a letter, or NULL, is ``und`` with score 0, as is every text
    if no language is known. On a tie the first language by name wins."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        def work(texts: pa.Array):
            trees = sent.value
            letters = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
            if trees is None or not len(texts):
                return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
            bits = trees.describe(texts)
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            return [
                pa.array([trees.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], pa.string()),
                pa.array(np.where(letters, share, 0.0)),
            ]

        return work

    return map_texts(docs, text, keep, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], start)
