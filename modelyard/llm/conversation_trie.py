"""The trie of turns that conversations share from their start, also where a conversation
begins with turns of another one.

A turn is kept once and known by a reference, the checksum of its role and text. A
conversation's beginning is known by the product of its turns' references. The product of a
head taken from one conversation and a suffix of another follows from the two running products,
so no rebuilt conversation is written out. Beginnings with equal products form a node, and
every node checks that the last turns of all its members have one reference. As products can
be divided, equal products and equal last turns mean equal products one turn before; so the
checks of all nodes together prove whole beginnings equal.

Sums over subtrees need no walk through levels. Each node is named by its smallest member, and
the nodes with one name form a chain that runs down to that conversation's end. A subtree is
the rest of its own chain and the whole chains of its other members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.checkpoints import checkpointed
from modelyard.llm.running_products import NO_MODULUS, power, running_products

#: Four products, each with (base, prime), make up 124 bits.
PRODUCTS = {"x0": (1403580817, 2147483647), "x1": (1177259311, 2147483629), "x2": (912839477, 2147483587), "x3": (655188493, 2147483579)}
NODE = ["depth", "f", "g"]


def turn_references(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, x0..x3, r0, r1, bytes): parts of each turn's checksum and the bytes of its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    part = lambda i: F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("long")
    return (
        turns.filter("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
        .select("conv_id", "turn", *[part(i).alias(f"x{i}") for i in range(4)], part(0).alias("r0"), part(1).alias("r1"), "bytes")
    )


def _packed(x: list[Column]) -> list[Column]:
    return [F.shiftleft(x[i], 31).bitwiseOR(x[i + 1]).alias(name) for i, name in ((0, "f"), (2, "g"))]


def memberships(turns: DataFrame, heads: DataFrame | None) -> DataFrame:
    """(conv_id, length, depth, f, g, r0, r1, bytes): each beginning of each rebuilt conversation,
    from no turn (depth 0) to all, with its product and the reference and bytes of its last turn."""
    own = running_products(turn_references(turns), "conv_id", ["turn", "r0", "r1"], PRODUCTS)
    x = list(PRODUCTS)
    size = own.groupBy("conv_id").agg(F.max("place").alias("size"))
    if heads is None:
        heads = size.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head"))
    asked = heads.select("conv_id", "base_id", F.col("head").cast("long").alias("head")).filter("base_id <> conv_id AND head > 0")
    plan = (
        size.join(asked, "conv_id", "left")
        .join(size.select(F.col("conv_id").alias("base_id"), F.col("size").alias("base_size")), "base_id", "left")
        .select(
            "conv_id", "base_id", F.coalesce("head", F.lit(0)).alias("skip"),
            F.coalesce(F.least("head", F.coalesce("base_size", F.lit(0))), F.lit(0)).alias("taken"), "size",
        )
        .withColumn("length", F.col("taken") + F.greatest(F.col("size") - F.col("skip"), F.lit(0)))
    )
    plan = checkpointed(plan)
    source = own.select(F.col("conv_id").alias("base_id"), F.col("place").alias("depth"), *x, "r0", "r1", "bytes")
    head = (
        plan.filter("taken > 0")
        .select("conv_id", "length", "base_id", "taken", F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("depth"))
        .join(source, ["base_id", "depth"])
    )
    # A suffix turn's product is that of the head, and of the own turns after ``skip`` moved into place.
    reached = head.filter("depth = taken").select("conv_id", *[F.col(c).alias(f"h{c}") for c in x])
    skipped = own.select("conv_id", F.col("place").alias("skip"), *[F.col(c).alias(f"s{c}") for c in x])
    moves = plan.filter("size > skip").join(reached, "conv_id", "left").join(skipped, ["conv_id", "skip"], "left")
    shift = F.col("taken") - F.col("skip")
    moves = moves.select("conv_id", "length", "skip", shift.alias("shift"), *[f"h{c}" for c in x], *[f"s{c}" for c in x],
                         *[power(b, shift, p).alias(f"m{c}") for c, (b, p) in PRODUCTS.items()])
    moved = [
        ((F.col(c) - F.coalesce(f"s{c}", F.lit(0)) + p) % p * F.col(f"m{c}") + F.coalesce(f"h{c}", F.lit(0))) % p
        for c, (_, p) in PRODUCTS.items()
    ]
    suffix = own.join(moves, "conv_id").filter("place > skip")
    zero = F.lit(0).cast("long")
    last = ["r0", "r1", "bytes"]
    return (
        plan.select("conv_id", "length", *[zero.alias(c) for c in (*NODE, *last)])
        .union(head.select("conv_id", "length", "depth", *_packed([F.col(c) for c in x]), *last))
        .union(suffix.select("conv_id", "length", (F.col("place") + F.col("shift")).alias("depth"), *_packed(moved), *last))
    )


def id_digests(ids: DataFrame) -> DataFrame:
    """(depth, f, g, ends_sha256): the SHA-256 of each node's conv_ids, ascending and joined by commas.

    The ids are first joined to stretches in all tasks. A checksum has to read them in order, so
    one task then goes over the stretches of a node, one batch at a time."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            *node, conv = (batch.column(i).to_numpy() for i in range(4))
            new = np.logical_or.reduce([c[1:] != c[:-1] for c in node])
            begins = np.concatenate(([0], np.flatnonzero(new) + 1))
            texts = [",".join(map(str, part.tolist())) for part in np.split(conv, begins[1:])]
            yield pa.RecordBatch.from_arrays([*[pa.array(c[begins]) for c in (*node, conv)], pa.array(texts, pa.string())], names=[*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done: list[tuple] = []
        for node, stretches in groupby(rows, key=lambda row: row[:3]):
            sha = hashlib.sha256(next(stretches)[4].encode())
            for stretch in stretches:
                sha.update(b"," + stretch[4].encode())
            done.append((*node, sha.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done])
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done])

    keys = ", ".join(f"{c} long" for c in NODE)
    order = [*NODE, "conv_id"]
    joined = ids.select(*order).repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    stretches = joined.mapInArrow(join, f"{keys}, first long, ids string")
    return stretches.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, f"{keys}, ends_sha256 string")


def prefix_trie(turns: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``heads`` (conv_id, base_id, head) rebuilds conversations: one begins with the first ``head``
    turns of ``base_id`` (all, if that has fewer; none, if it doesn't exist) and goes on with its
    own turns after the first ``head``. Columns: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``, ``saved_tokens``
    (bytes of text in the subtree that storing shared turns once saves) and ``ends_sha256``.

    Turns are ordered by number, NULL first, equal numbers by the turns' checksums; repeated rows
    are turns of their own. NULL roles and texts count as empty. Turns without a conversation are
    left out. An empty table has no nodes. Two beginnings with equal products but other last
    turns, which 124 bits all but exclude, fail the job rather than give a wrong node.
    """
    members = checkpointed(memberships(turns, heads))
    same = (F.min("r0") == F.max("r0")) & (F.min("r1") == F.max("r1"))
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("deepest"),
        F.max("bytes").alias("bytes"), same.alias("same"),
    ).select(
        *NODE, "conv_id", "n_convs", (-F.col("depth")).alias("up"),
        F.when(F.col("same"), (F.col("n_convs") - 1) * F.col("bytes")).otherwise(F.raise_error(F.lit("different turns have equal products"))).cast("long").alias("saved"),
        (F.col("deepest") == F.col("depth")).cast("long").alias("leaves"),
    )
    # Along each chain from its end upwards: what the rest of the chain holds.
    chain = running_products(nodes, "conv_id", ["up"], {"saved": (1, NO_MODULUS), "leaves": (1, NO_MODULUS)})
    whole = chain.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("saved").alias("chain_saved"), F.max("leaves").alias("chain_leaves")
    )
    joining = members.select("conv_id", *NODE).join(whole, "conv_id").filter("depth < top")
    hanging = joining.groupBy(*NODE).agg(
        F.sum("chain_saved").alias("more_saved"), F.sum("chain_leaves").alias("more_leaves"),
        F.sum((F.col("top") == F.col("depth") + 1).cast("long")).alias("more_children"),
    )
    parents = joining.filter("top = depth + 1").select(F.col("conv_id").alias("child"), "top", *NODE).join(
        chain.select(*NODE, F.col("conv_id").alias("parent")), NODE
    ).select(F.col("child").alias("conv_id"), F.col("top").alias("depth"), "parent")
    ends = id_digests(members.filter("depth = length"))
    count = lambda c: F.coalesce(c, F.lit(0))
    return (
        chain.join(hanging, NODE, "left").join(ends, NODE, "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            ((F.col("place") > 1).cast("long") + count("more_children")).alias("n_children"),
            (F.col("leaves") + count("more_leaves")).alias("n_leaves"),
            (F.col("saved") + count("more_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
