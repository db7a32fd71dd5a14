"""Find benchmark passages in training documents with an FM-index per shard of texts.

A passage is any window of consecutive words of a benchmark item. A shard is a block of
whole texts inside a task: its words are numbered by the benchmark's vocabulary, runs of
such words long enough to hold a window are indexed, all windows are searched backwards at
once, and the occurrences are merged into the spans to remove.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from modelyard.llm.arrow_text import IN_WORD, LOWER, byte_blocks, map_texts, quoted, runs
from modelyard.llm.fm_index import FMIndex
from modelyard.llm.spans import replace_spans

#: Bytes of text indexed together.
SHARD_BYTES = 4 << 20
#: Benchmark rows whose windows are sent to the tasks at once; more are searched in turns.
ITEMS_AT_ONCE = 20_000

BASE = 0x9E3779B97F4A7C15
SPAN = StructType([StructField("start", IntegerType(), False), StructField("end", IntegerType(), False)])
SPANS = pa.list_(pa.struct([pa.field("start", pa.int32(), False), pa.field("end", pa.int32(), False)]))


@lru_cache(2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(count - 1, b, np.uint64))))
        for b in (BASE, pow(BASE, -1, 1 << 64))
    )


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, A-Z read as lower case."""
    inside = IN_WORD[data]
    start, end = runs(inside, offsets)
    if not len(start):
        return start, end, np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    terms = np.where(inside, LOWER[data], 0) * power[:len(data)]
    return start, end, np.add.reduceat(terms, start) * inverse[start]


@dataclass
class Phrases:
    """The distinct windows of some benchmark items, as numbered words."""

    vocabulary: np.ndarray  # sorted word hashes; the number of a word is its index + 1
    spelling: list[bytes]  # the words in that order
    windows: np.ndarray  # one row per window
    lengths: np.ndarray
    items: list[list[str]]  # the ids of the items that hold each window

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], width: int) -> Phrases:
        texts = pa.array([t or "" for _, t in items], pa.string())
        words: dict[int, bytes] = {}
        held: dict[tuple[int, ...], set[str]] = {}
        for first, data, offsets in byte_blocks(texts):
            start, end, hashes = words_of(data, offsets)
            low = LOWER[data].tobytes()
            words.update((h, low[a:b]) for h, a, b in zip(hashes.tolist(), start.tolist(), end.tolist()))
            for row, (a, b) in enumerate(zip(*(np.searchsorted(start, x) for x in (offsets[:-1], offsets[1:])))):
                own = hashes[a:b].tolist()
                for i in range(max(1, len(own) - width + 1) if own else 0):
                    ids = held.setdefault(tuple(own[i:i + width]), set())
                    ids.update(filter(None, items[first + row][:1]))
        vocabulary = np.array(sorted(words), np.uint64)
        windows = np.zeros((len(held), width), np.int64)
        for row, window in enumerate(held):
            windows[row, :len(window)] = np.searchsorted(vocabulary, np.array(window, np.uint64)) + 1
        lengths = np.fromiter(map(len, held), np.int64, len(held))
        return cls(vocabulary, [words[h] for h in vocabulary.tolist()], windows, lengths, [sorted(x) for x in held.values()])


def occurrences(phrases: Phrases, data, offsets, start, end, hashes) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, window) of every occurrence of a window in a shard."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(phrases.windows) or not len(start):
        return none
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    a, b = runs(number > 0, np.append(np.searchsorted(start, offsets[:-1]), len(start)))
    long = b - a >= phrases.lengths.min()
    a, b = a[long], b[long]
    if not len(a):
        return none
    # The runs that can hold a window, each followed by a separator.
    sizes = b - a + 1
    origin = np.repeat(a - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    symbols = number[np.minimum(origin, len(number) - 1)]
    symbols[np.cumsum(sizes) - 1] = 0
    index = FMIndex(symbols)
    low, high = index.search(phrases.windows, phrases.lengths)
    count = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    word = origin[index.locate(rows)]
    # Equal hashes are not yet equal words: compare the spelling of each word once.
    low_text, spelled = LOWER[data].tobytes(), phrases.spelling
    hit = _covered(word, phrases.lengths[window], len(start))
    wrong = np.zeros(len(start) + 1, np.int64)
    for i in np.flatnonzero(hit).tolist():
        wrong[i + 1] = low_text[start[i]:end[i]] != spelled[number[i] - 1]
    wrong = np.cumsum(wrong)
    right = wrong[word + phrases.lengths[window]] == wrong[word]
    return word[right], window[right]


def _covered(first: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any of the spans."""
    change = np.bincount(first, minlength=size + 1) - np.bincount(first + lengths, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


FIELDS = [
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(SPAN)),
]


def _code_points(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Code points before each byte position."""
    return np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))[positions]


def _search(phrases: list[Phrases], cut: bool):
    """The function from texts to FIELDS, and to what is left if ``cut``, for one task."""

    def work(texts: pa.Array):
        n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        items: list[list[str]] = [[] for _ in range(len(texts))]
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, offsets in byte_blocks(texts, SHARD_BYTES):
            start, end, hashes = words_of(data, offsets)
            bounds = np.searchsorted(start, offsets)
            bounds[-1] = len(start)
            rows = slice(first, first + len(offsets) - 1)
            n_words[rows] = np.diff(bounds)
            hit = np.zeros(len(start), bool)
            for part in phrases:
                word, window = occurrences(part, data, offsets, start, end, hashes)
                hit |= _covered(word, part.lengths[window], len(start))
                doc = np.searchsorted(bounds, word, side="right") - 1
                for pair in np.unique(doc * len(part.items) + window).tolist():
                    items[first + pair // len(part.items)] += part.items[pair % len(part.items)]
            n_hit[rows] = np.diff(np.concatenate(([0], np.cumsum(hit)))[bounds])
            a, b = runs(hit, bounds)
            doc = np.searchsorted(bounds, a, side="right") - 1
            for d in np.unique(doc).tolist():
                own, text = doc == d, data[offsets[d]:offsets[d + 1]]
                ends = (_code_points(text, x - offsets[d]).tolist() for x in (start[a[own]], end[b[own] - 1]))
                spans[first + d] = [{"start": x, "end": y} for x, y in zip(*ends)]
        found = [pa.array(n_words), pa.array(n_hit), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())), pa.array(spans, SPANS)]
        if cut:
            left = (replace_spans(t.as_py(), [(x["start"], x["end"], "") for x in s]) if s else t.as_py() for t, s in zip(texts, spans))
            found.append(pa.array(left, pa.string()))
        return found

    return work


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: tuple[str, ...] | None = ("doc_id",),
    item: str = "item_id", item_text: str = "text", width: int = 13, cut: bool = False,
) -> DataFrame:
    """Per document: ``row`` (the kept columns), ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (ids of the items with an occurring window) and
    ``spans`` (what to remove, in code points, merged). With ``cut``, also ``rest``: the text
    without the spans.

    Words are runs of letters and digits, A-Z read as lower case, and every character
    beyond ASCII. An item with fewer than ``width`` words is one window; without words, or
    NULL, it is never found. NULL and empty texts have no words. An item without an id
    hits but names no item. The benchmark is the query set: it is read in parts of at most
    ``ITEMS_AT_ONCE`` rows, which are sent to every task.
    """
    parts, now = [], []
    for r in benchmark.select(F.col(quoted(item)).cast("string"), F.col(quoted(item_text))).toLocalIterator():
        now.append((r[0], r[1]))
        if len(now) == ITEMS_AT_ONCE:
            parts.append(Phrases.of(now, width))
            now = []
    parts += [Phrases.of(now, width)] if now else []
    sent = [docs.sparkSession.sparkContext.broadcast(p) for p in parts]
    fields = [*FIELDS, StructField("rest", StringType())] if cut else FIELDS
    return map_texts(docs, text, keep, fields, lambda: _search([p.value for p in sent], cut))


def contaminated():
    """Column: at least a twentieth of the words is benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def digest(items):
    """Column: SHA-256 of the sorted ids, comma-joined."""
    return F.sha2(F.array_join(items, ","), 256)
