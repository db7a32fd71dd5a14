"""Licence notices in texts, by an index of the rarest words of each notice and their places.

The corpus itself says which words of a notice are rare. Where several of them stand in a text
as far apart as in the notice, the notice is aligned there. It counts if its key phrases follow
in place; the score says how much of the notice stands around them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from modelyard.llm.arrow_text import map_texts, quoted

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Phrases that name a licence by themselves.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: How many of a notice's rarest words are looked up, and how many words may be added or lost between two of them.
RAREST, DRIFT = 4, 3
#: The types of what is found in a text, from the number of its words to the score.
ARROW_TYPES = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())


def words_of(text: bytes | str | None) -> list[bytes]:
    """The words of a text: digits, letters and every character beyond ASCII; A-Z as lower case."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return WORD.findall(raw.lower())


def places(words: Sequence[bytes], phrase: Sequence[bytes], within: range) -> int | None:
    """Where in ``within`` the phrase's words stand one after another."""
    n = len(phrase)
    return next((i for i in within if i >= 0 and words[i:i + n] == phrase), None)


@dataclass(frozen=True)
class Notice:
    """The usual text of a licence notice, and the phrases in it that a match must hold."""

    label: str
    text: str
    keys: tuple[str, ...]

    def __post_init__(self):
        words = words_of(self.text)
        for key in self.keys:
            if places(words, words_of(key), range(len(words))) is None:
                raise ValueError(f"the notice of {self.label} doesn't hold its key phrase {key!r}")


NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify", "with or without fee is hereby granted"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms", "the following conditions are met"),
    ),
    *[
        Notice(f"{short}-{n}.0", f"licensed under the GNU {name} General Public License, version {n}",
               (f"gnu {name} general public license".replace("  ", " "), f"version {n}"))
        for short, name, versions in (("gpl", "", (2, 3)), ("lgpl", "Lesser", (3,)), ("agpl", "Affero", (3,)))
        for n in versions
    ],
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license v 2 0",),
    ),
    *[
        Notice(f"cc-by-{terms}4.0", f"licensed under CC BY-{terms}4.0", (f"cc by {terms.replace('-', ' ')}4 0",))
        for terms in ("", "sa-", "nc-", "nd-", "nc-sa-", "nc-nd-")
    ],
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


class Aligned:
    """A notice made ready: its words with their weights, rarest words and key phrases with places."""

    def __init__(self, notice: Notice, weight: dict[bytes, float]):
        self.label = notice.label
        self.words = words_of(notice.text)
        self.weights = [weight[w] for w in self.words]
        once = [w for w in dict.fromkeys(self.words) if self.words.count(w) == 1]
        self.rare = sorted(once, key=lambda w: (-weight[w], w))[:RAREST]
        self.at = {w: self.words.index(w) for w in self.rare}
        self.keys = [(places(self.words, key, range(len(self.words))), key) for key in map(words_of, notice.keys)]

    def score(self, words: list[bytes], found: dict[bytes, list[int]]) -> float:
        """The greatest share of the notice, by weight, that stands at one place of a text; 0
        where fewer than two of the rare words agree on a place or a key phrase is missing."""

        def near(w: bytes, at: int) -> bool:
            spots = found.get(w, ())
            k = bisect_left(spots, at - DRIFT)
            return k < len(spots) and spots[k] <= at + DRIFT

        best, total = 0.0, sum(self.weights)
        present = [w for w in self.rare if w in found]
        for i, seed in enumerate(present[:-1]):
            for spot in found[seed]:
                begin = spot - self.at[seed]
                if not any(near(w, begin + self.at[w]) for w in present[i + 1:]):
                    continue
                if any(places(words, key, range(begin + at - DRIFT, begin + at + DRIFT + 1)) is None for at, key in self.keys):
                    continue
                around = Counter(words[max(0, begin - DRIFT):begin + len(self.words) + DRIFT])
                here = 0.0
                for w, weight in zip(self.words, self.weights):
                    if around[w] > 0:
                        around[w] -= 1
                        here += weight
                best = max(best, here / total)
                if here == total:
                    return 1.0
        return best


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> tuple[int, dict[bytes, int]]:
    """The number of texts, and in how many of them each word of a vocabulary stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for t in batch.column(0).cast(pa.binary()):
                count.update(vocabulary.intersection(words_of(t.as_py())))
            count[b""] += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in count], pa.string()), pa.array(list(count.values()), pa.int64())], names=["word", "n"]
        )

    counted = docs.select(F.col(quoted(text))).mapInArrow(run, "word string, n long")
    found = {r["word"].encode(): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found.pop(b"", 0), found


def licence_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text", keep: Sequence[str] | None = ("doc_id",)
) -> DataFrame:
    """One row per document: ``row`` (the kept columns), ``n_words``, ``phrase_at`` (the first
    word of every place of a phrase of PHRASES, ascending), ``phrase_labels``, ``notice_labels``
    (both distinct and sorted) and ``score`` (1 with a phrase, else the best notice's share).

    All texts are read whole, twice: once to count in how many of them each word of the notices
    stands, once to search. Only those counts, one per notice word, reach the driver. A NULL or
    empty text has no words, no labels and score 0. Repeated rows give repeated rows.
    """
    vocabulary = frozenset(w for n in notices for w in words_of(n.text))
    total, frequency = document_frequencies(docs, vocabulary, text)
    weight = {w: math.log((1 + total) / (1 + frequency.get(w, 0))) + 1e-3 for w in vocabulary}
    # A notice whose key words stand in no text can't be found.
    possible = [n for n in notices if all(frequency.get(w) for key in n.keys for w in words_of(key))]
    seen = {w: x if frequency.get(w) else 0.0 for w, x in weight.items()}

    def start():
        ready = [Aligned(n, seen) for n in possible]
        phrases = [(label, words_of(phrase)) for label, phrase in PHRASES.items()]
        wanted = {w for a in ready for w in a.rare} | {p[0] for _, p in phrases}

        def search(raw: bytes | None) -> tuple[int, list[int], list[str], list[str], float]:
            words = words_of(raw)
            found: dict[bytes, list[int]] = defaultdict(list)
            for i in compress(range(len(words)), map(wanted.__contains__, words)):
                found[words[i]].append(i)
            at, named = [], set()
            for label, phrase in phrases:
                spots = [i for i in found.get(phrase[0], ()) if words[i:i + len(phrase)] == phrase]
                at += spots
                named |= {label} if spots else set()
            scores = [(a.label, s) for a in ready if (s := a.score(words, found))]
            best = 1.0 if at else max((s for _, s in scores), default=0.0)
            return len(words), sorted(at), sorted(named), sorted({label for label, _ in scores}), best

        def work(texts: pa.Array):
            columns = list(zip(*(search(t.as_py()) for t in texts.cast(pa.binary())))) or [()] * 5
            return [pa.array(list(c), f) for c, f in zip(columns, ARROW_TYPES)]

        return work

    fields = [
        StructField("n_words", LongType()),
        StructField("phrase_at", ArrayType(LongType())),
        StructField("phrase_labels", ArrayType(StringType())),
        StructField("notice_labels", ArrayType(StringType())),
        StructField("score", DoubleType()),
    ]
    return map_texts(docs, text, keep, fields, start)
