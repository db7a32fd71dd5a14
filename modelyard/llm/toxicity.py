"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is the bag of its character n-grams (of 3 to 5 bytes, word ends included), so a
misspelling shares most vectors with the word it hides. The bags of a text are averaged;
embeddings and the softmax on top are trained jointly in numpy on a bounded sample. As the
network is linear after averaging, scoring adds up one number per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from modelyard.llm.arrow_text import IN_WORD, LOWER, byte_blocks, map_texts, quoted
from modelyard.llm.held_out import sample_per_class, to_learn_from

#: Texts per label that the model is fitted on, and the longest text among them.
FIT_ROWS = 2500
FIT_CHARS = 20_000

BUCKET_BITS = 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
#: An average over a whole text is small where few words matter; this brings it to the softmax's range.
SCALE = 20
#: Standard errors by which an n-gram's share of texts must differ between the labels.
SIGNIFICANT = 5.0
#: Pull of every parameter towards zero.
DECAY = 1e-5
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def subwords(data: np.ndarray) -> np.ndarray:
    """For each n-gram length and byte position, the bucket of the n-gram that begins there;
    0 if it doesn't lie in one word (its first and last byte may be word ends)."""
    inside = IN_WORD[data]
    n = len(data)
    low = np.full(n + 4, 32, np.uint32)
    low[:n] = np.where(inside, LOWER[data], 32)
    inside = np.append(inside, np.zeros(4, bool))
    mixed = low[:n] * _MIX[0]
    mixed += low[1:n + 1] * _MIX[1]
    whole = np.ones(n, bool)
    buckets = np.empty((len(GRAMS), n), np.uint32)
    for out, size in zip(buckets, GRAMS):
        mixed += low[size - 1:n + size - 1] * _MIX[size - 1]
        whole &= inside[size - 2:n + size - 2]
        np.right_shift(mixed, np.uint32(15), out=out)
        out ^= mixed
        out *= _MIX[0]
        out >>= np.uint32(32 - BUCKET_BITS)
        out *= whole
    return buckets


@dataclass
class ToxicityModel:
    """What scoring needs of the trained network: the logit that each n-gram adds to the
    average, and the bias."""

    weight: np.ndarray
    bias: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The logit of every text: its n-grams' average, or the bias if it has no words."""
        out = np.full(len(texts), self.bias)
        ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
        for first, data, offsets in byte_blocks(ended):
            worth = np.zeros(len(data) + 1)
            count = np.zeros(len(data) + 1, np.int64)
            for row in subwords(data):
                worth[1:] += self.weight.take(row)
                count[1:] += row > 0
            worth, count = (np.diff(np.cumsum(x)[offsets]) for x in (worth, count))
            out[first:first + len(count)] += worth / np.maximum(count, 1)
        return out


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, their shares in their text, and where each text begins."""
    ids, shares, sizes = [], [], []
    for text in texts:
        grams = subwords(np.frombuffer(f" {text} ".encode(), np.uint8))
        found, count = np.unique(grams[grams > 0], return_counts=True)
        if not len(found):
            found, count = np.zeros(1, np.uint32), np.zeros(1, np.int64)
        ids.append(found.astype(np.int32))
        shares.append((count / max(1, count.sum())).astype(np.float32))
        sizes.append(len(found))
    return np.concatenate(ids), np.concatenate(shares), np.cumsum([0, *sizes[:-1]])


def _telling(ids: np.ndarray, label: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which n-grams occur in significantly more texts of one label than of the other. The
    others keep no vector: they could only memorise the labels, right or wrong, of a few texts."""
    found = np.stack([np.bincount(ids[label == k], minlength=1 << BUCKET_BITS) for k in (0, 1)])
    share, pooled = found / sizes[:, None], found.sum(axis=0) / sizes.sum()
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / sizes).sum())
    z = np.abs(share[1] - share[0]) / error
    return z >= min(SIGNIFICANT, z.max() / 2)


def fit(texts: list[str], labels: np.ndarray, importance: np.ndarray | None = None, epochs: int = 100, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by Adam over all texts at once. ``importance``
    weighs the texts. With one label only, or no texts, the score is constant."""
    labels = np.asarray(labels, np.int64)
    if len(labels) == 0 or labels.min() == labels.max():
        share = 0.99 if len(labels) and labels[0] else 0.01
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    importance = np.ones(len(labels)) if importance is None else np.asarray(importance, np.float64)
    importance = (importance / importance.sum()).astype(np.float32)[:, None]
    ids, shares, starts = _bags(texts)
    text_of = np.repeat(np.arange(len(labels)), np.diff(np.append(starts, len(ids))))
    shares = shares * _telling(ids, labels[text_of], np.bincount(labels))[ids]
    used = np.flatnonzero(shares)
    ids, shares, text_of = ids[used], shares[used], text_of[used]
    number, ids = np.unique(ids, return_inverse=True)
    draw = np.random.default_rng(seed)
    embedding = draw.normal(0, 0.1, (DIMENSIONS, len(number))).astype(np.float32)
    softmax = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, importance[:, 0])).astype(np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (embedding, softmax, bias)]
    truth = np.eye(2, dtype=np.float32)[labels]
    for step in range(1, epochs + 1):
        mean = SCALE * np.stack([np.bincount(text_of, row[ids] * shares, len(labels)) for row in embedding], 1)
        raw = mean @ softmax + bias
        p = np.exp(raw - raw.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - truth) * importance
        back = SCALE * error @ softmax.T
        slope = np.stack([np.bincount(ids, column[text_of] * shares, len(number)) for column in back.T])
        for value, gradient, (m, v) in zip((embedding, softmax, bias), (slope, mean.T @ error, error.sum(axis=0)), state):
            gradient = gradient + DECAY * value
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    weight[number] = SCALE * (softmax[:, 1] - softmax[:, 0]) @ embedding
    return ToxicityModel(weight, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``FIT_ROWS`` labelled texts per label that aren't held out. Long texts are
    cut into pieces of ``FIT_CHARS`` that share the text's label and weight, and of all pieces at most
    ``FIT_ROWS`` per label are taken, so what reaches the driver is bounded. Each text stands for
    as many as its label has in all, so scores don't depend on how much of a label was taken."""
    known = to_learn_from(labels, key, label).groupBy(label).count()
    chosen = sample_per_class(labels, key, label, FIT_ROWS)
    length = F.greatest(F.length("text"), F.lit(1))
    pieces = F.ceil(length / FIT_CHARS).cast("int")
    place = Window.partitionBy(label).orderBy(F.xxhash64(key, "piece"), key, "piece", F.xxhash64("text"))
    rows = (
        docs.select(key, F.col(quoted(text)).alias("text")).filter("text IS NOT NULL")
        .join(F.broadcast(chosen), key)
        .select(key, label, "text", pieces.alias("pieces"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
        .select(key, label, "piece", (1 / F.col("pieces")).alias("part"), F.substring("text", F.col("piece") * FIT_CHARS + 1, F.lit(FIT_CHARS)).alias("text"))
        .withColumn("place", F.row_number().over(place)).filter(F.col("place") <= FIT_ROWS)
        .toPandas()
        .sort_values([label, "place"])
    )
    importance = rows["part"] * rows[label].map({r[label]: r["count"] for r in known.collect()}) / rows.groupby(label)["part"].transform("sum")
    return fit(rows["text"].tolist(), rows[label].to_numpy(), importance.to_numpy())


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] | None = ("doc_id",)) -> DataFrame:
    """``row`` (the kept columns) and ``score``, from 0 to 1, for every row. A text without
    words, or NULL, gets the score that the model gives to nothing."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, text, keep, [StructField("score", DoubleType())],
        lambda: lambda texts: [pa.array(1 / (1 + np.exp(-np.clip(sent.value.logits(texts), -60, 60))))],
    )
