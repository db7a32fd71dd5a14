"""Count tokens once, then follow edits without encoding whole texts again.

A text is cut where no token can cross: before a space between two other characters. Each
piece is a leaf of a segment tree that holds characters and tokens; a node holds the sums
below it. An edit finds the leaves that it touches from the character sums, encodes only
these (and a neighbour, where the edit removed the cut between them), and updates the sums
on the way up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from modelyard.llm.arrow_text import map_texts, quoted

#: How byte-level vocabularies split a text into words before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: White space so long that the pattern can only match it at the end of what is encoded.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")
#: Least characters of a piece.
PIECE = 256
CUT = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks, from the machine that submits the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pieces(text: str) -> list[str]:
    """The text in pieces of at least ``PIECE`` characters, cut where tokens can't cross."""
    out, start = [], 0
    while cut := CUT.search(text, start + PIECE):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]] if start < len(text) else out


@dataclass
class CountTree:
    """Sums of characters and tokens: node 1 is the root, the children of k are 2k and 2k+1."""

    nodes: np.ndarray

    @classmethod
    def of(cls, leaves: Sequence[tuple[int, int]]) -> CountTree:
        width = 1 << max(0, len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), np.int64)
        if len(leaves):
            nodes[width:width + len(leaves)] = leaves
        while width > 1:
            width //= 2
            nodes[width:2 * width] = nodes[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    @property
    def characters(self) -> int:
        return int(self.nodes[1, 0])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one, for the end) and where it begins."""
        k, start, width = 1, 0, len(self.nodes) // 2
        while k < width:
            k *= 2
            if position >= start + self.nodes[k, 0] and self.nodes[k + 1, 0]:
                start += int(self.nodes[k, 0])
                k += 1
        return k, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        change = np.array((characters, tokens)) - self.nodes[leaf]
        while leaf:
            self.nodes[leaf] += change
            leaf //= 2


class Counter:
    """Token counts of texts and of their later versions."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encoded = 0  # characters encoded so far

    def count(self, text: str) -> int:
        self.encoded += len(text)
        # The last character of white space belongs to what follows, the rest is a word of its own.
        cuts = [0, *(m.end() - 1 for m in LONG_SPACE.finditer(text) if m.end() < len(text)), len(text)]
        return sum(len(self.encoding.encode_ordinary(text[a:b])) for a, b in zip(cuts, cuts[1:]))

    def tree(self, text: str) -> CountTree:
        return CountTree.of([(len(p), self.count(p)) for p in pieces(text)])

    def edit(self, tree: CountTree, text: str, start: int, end: int, new: str) -> str:
        """Replace text[start:end] and bring the tree up to date; returns the new text.

        All leaves touched become one. It is widened until both its ends are cuts of the
        new text, too.
        """
        out = text[:start] + new + text[end:]
        first, a = tree.leaf_at(max(0, start - 1))
        last, b = tree.leaf_at(end)
        b += int(tree.nodes[last, 0])
        shift = len(out) - len(text)

        def is_cut(position: int) -> bool:
            return position in (0, len(out)) or bool(CUT.match(out, position))

        while not is_cut(a):
            first, a = tree.leaf_at(a - 1)
        while not is_cut(b + shift):
            last, b = tree.leaf_at(b)
            b += int(tree.nodes[last, 0])
        for leaf in range(first + 1, last + 1):
            if tree.nodes[leaf].any():
                tree.put(leaf, 0, 0)
        tree.put(first, b + shift - a, self.count(out[a:b + shift]))
        return out


LEAF = StructType([StructField("characters", LongType()), StructField("tokens", LongType())])
EDITS = "array<struct<start: int, end: int, new: string>>"


def token_trees(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``leaves`` for every row: characters and tokens of each
    piece of the text, from which its tree is built. NULL and empty texts have no leaves."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        counter = Counter(sent.value)

        def work(texts: pa.Array):
            leaves = [[{"characters": len(p), "tokens": counter.count(p)} for p in pieces(t.as_py() or "")] for t in texts]
            return [pa.array(leaves, pa.list_(pa.struct([("characters", pa.int64()), ("tokens", pa.int64())])))]

        return work

    return map_texts(docs, text, keep, [StructField("leaves", ArrayType(LEAF))], start)


def follow_edits(rows: DataFrame, ranks: dict[bytes, int], key: str, text: str, leaves: str, edits: str) -> DataFrame:
    """(key, n_tokens_before, n_tokens, n_chars, n_reencoded) after the edits of each row.

    ``edits`` is an array of start, end and new text in code points, each relative to the
    text after those before it. Positions beyond the text mean its end, an end before its
    start means the start, NULL positions 0 and a NULL text nothing. NULL edits change
    nothing; a NULL text is empty. ``n_reencoded`` counts the characters encoded again.
    """
    sent = rows.sparkSession.sparkContext.broadcast(ranks)
    columns = rows.select(F.col(quoted(key)).alias("id"), quoted(text), quoted(leaves), F.col(quoted(edits)).cast(EDITS))
    results = ("n_tokens_before", "n_tokens", "n_chars", "n_reencoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(sent.value)
        for batch in batches:
            out = []
            for now, held, changes in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                now = now or ""
                tree = CountTree.of([(x["characters"], x["tokens"]) for x in held or ()])
                before, encoded = tree.tokens, counter.encoded
                for change in changes or ():
                    start = min(max(0, change["start"] or 0), len(now))
                    end = min(max(start, change["end"] or 0), len(now))
                    now = counter.edit(tree, now, start, end, change["new"] or "")
                out.append((before, tree.tokens, tree.characters, counter.encoded - encoded))
            counts = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], names=["id", *results])

    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} long" for c in results)).withColumnRenamed("id", key)


def counts_after_edits(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", edits: str = "edits") -> DataFrame:
    """Count every text of ``docs`` once, then follow its edits; see :func:`follow_edits`."""
    ranks = read_ranks(vocabulary)
    trees = token_trees(docs.select(F.col(quoted(key)).alias("id"), F.col(quoted(text)).alias("text"), F.col(quoted(edits)).alias("edits")), ranks)
    return follow_edits(trees.select("row.*", "leaves"), ranks, "id", "text", "leaves", "edits").withColumnRenamed("id", key)
