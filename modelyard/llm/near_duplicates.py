"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Every text becomes a 64-bit fingerprint of its word shingles. Two fingerprints that differ
in at most ``distance`` bits agree in one of ``distance // 2 + 1`` segments up to a single
bit. So each fingerprint is indexed under every segment with one bit left out; fingerprints
under an equal key are compared in full, and the links become connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from modelyard.llm.arrow_text import map_texts, quoted
from modelyard.llm.checkpoints import checkpointed
from modelyard.llm.components import connected_components

SEED = 42
BITS = 64
SHORT_RUN = 8


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text: a bit is set if over half of the shingle hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words)) - 1
    pairs = zip(starts[:len(words) - width].tolist(), ends[width:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 255):
        part = hashes[i:i + 255].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle: int = 4) -> DataFrame:
    """The kept columns and ``fingerprint`` (its 64 bits as a long) of every document.

    A-Z count as lower case and words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; without words (or NULL) it gets zero.
    """

    def start():
        def work(texts: pa.Array):
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())), np.uint64, len(texts))
            return [pa.array(found.view(np.int64))]

        return work

    out = map_texts(docs, text, keep, [StructField("fingerprint", LongType())], start)
    return out.select(*[F.col(f"row.{quoted(c)}") for c in keep], "fingerprint")


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by at most one bit."""
    count = distance // 2 + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def variants(distance: int):
    """Column: the keys of a fingerprint, one per bit left out. A key holds the rest of the
    bit's segment and, below it, the number of the bit."""
    keys = []
    for first, width in segments(distance):
        part = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        keys += [
            F.shiftleft(part.bitwiseAND(((1 << width) - 1) ^ (1 << i)), 6).bitwiseOR(F.lit(first + i).cast("long"))
            for i in range(width)
        ]
    return F.array(*keys)


def spanning_links(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all values connected by steps of at most ``distance`` bits, one per
    value at most: a value that has been reached is not compared again."""
    left, right = [], []
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), at))
                right.append(found)
                queue.extend(found)
                rest = rest[~near]
    return left, right


def links_of_sorted(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among values with equal keys; the keys are sorted. Short runs are compared at
    each lag for all keys at once, longer ones by :func:`spanning_links`."""
    values = values.view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for lag in range(1, SHORT_RUN):
        near = short[lag:] & (keys[lag:] == keys[:-lag]) & (np.bitwise_count(values[lag:] ^ values[:-lag]) <= distance)
        left.append(values[:-lag][near])
        right.append(values[lag:][near])
    for k in np.flatnonzero(sizes > SHORT_RUN):
        a, b = spanning_links(values[starts[k]:starts[k] + sizes[k]], distance)
        left += a
        right += b
    return np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that leave connected exactly those which
    steps of at most ``distance`` bits connect.

    Fingerprints with an equal key meet in one sorted run. A large group of near copies
    gives one link per member and key, not all its pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush():
            keys, values = (np.concatenate(x) for x in zip(*held))
            a, b = links_of_sorted(keys, values, distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if held and keys[0] == keys[-1] == held[-1][0][-1]:
                held.append((keys, values))
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last run may go on in the next batch
            held.append((keys[:cut], values[:cut]))
            yield flush()
            held = [(keys[cut:], values[cut:])]
        if held:
            yield flush()

    return (
        distinct.select(F.explode(variants(distance)).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """(key, fingerprint, component_id) of every document: documents whose fingerprints are
    joined by steps of at most ``distance`` bits share a component, named by its smallest key.

    Equal fingerprints, exact copies among them, count once in the search. Documents
    without words link like any others. Repeated rows give repeated rows; an empty table
    gives an empty result. Fingerprints and links are written to the checkpoint folder.
    """
    prints = checkpointed(fingerprints(docs, text, (key,), shingle).withColumnRenamed(key, "id"))
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), distance))
    rooted = checkpointed(
        groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller key.

    Rows that repeat a key stay or go together, and they stay if any of them is the first of
    its group, so that no group is lost. Rows without a key stay.
    """
    groups = near_duplicate_groups(docs, text, key, shingle, distance)
    copies = groups.groupBy(F.col(key).alias("copy")).agg(F.min(F.col(key) != F.col("component_id")).alias("goes")).filter("goes")
    return docs.join(copies, docs[quoted(key)] == copies["copy"], "left_anti")
