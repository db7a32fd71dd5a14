"""Running products of a sequence, for keys of any size.

An element is a number t with a place i; a sequence has the product sum(t_i * base**i) modulo a
prime. Two neighbouring stretches combine by shifting the second one, so the stretches of a long
sequence are worked out in different tasks and only one row for each task is passed on. With
base 1 the product is a plain running sum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from modelyard.llm.checkpoints import checkpointed

#: For plain sums; above any sum that is worked out here.
NO_MODULUS = 1 << 62


def powers(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """base ** exponents modulo the prime, which is below 2**31 unless the base is 1."""
    out = np.ones(len(exponents), np.int64)
    if base == 1:
        return out
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out = np.where(exponents >> bit & 1, out * base % prime, out)
        base = base * base % prime
    return out


def power(base: int, exponent: Column, prime: int) -> Column:
    """The same for one column; a negative exponent gives the inverse."""
    squares = [base]
    while len(squares) < 31:
        squares.append(squares[-1] ** 2 % prime)
    left = F.pmod(exponent.cast("long"), F.lit(prime - 1))
    step = lambda done, s: F.when(left.bitwiseAND(s["bit"]) != 0, done * s["square"] % prime).otherwise(done)
    bits = F.array(*[F.struct(F.lit(1 << i).cast("long").alias("bit"), F.lit(s).cast("long").alias("square")) for i, s in enumerate(squares)])
    return F.when(exponent == 0, F.lit(1).cast("long")).otherwise(F.aggregate(bits, F.lit(1).cast("long"), step))


def running_products(rows: DataFrame, key: str, order: Sequence[str], terms: dict[str, tuple[int, int]]) -> DataFrame:
    """``rows`` with ``place`` (1, 2, ... within the key, by ``order``), and in place of each term
    column its running product up to that row, given {column: (base, prime)}.

    Key and terms are longs and never NULL, terms not negative. Rows are sorted over all tasks by
    key and order, so a key with most of the rows is spread out like any other. The result lies
    in the checkpoint folder.
    """
    names = list(terms)
    at = rows.columns.index(key)
    columns = [rows.columns.index(c) for c in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        last, count, carried = None, 0, dict.fromkeys(names, 0)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = batch.column(at).to_numpy()
            new = np.concatenate(([keys[0] != last], keys[1:] != keys[:-1]))
            begins = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            goes_on = np.cumsum(new) == 0  # rows of the key with which the batch before ended
            place = np.arange(n) - begins + 1 + np.where(goes_on, count, 0)
            out = list(batch.columns)
            for name, i in zip(names, columns):
                base, prime = terms[name]
                total = np.cumsum(batch.column(i).to_numpy() % prime * powers(base, place, prime) % prime)
                before = np.where(begins > 0, total[begins - 1], 0) - np.where(goes_on, carried[name], 0)
                total = (total - before) % prime
                carried[name] = int(total[-1])
                out[i] = pa.array(total)
            last, count = keys[-1], int(place[-1])
            yield pa.RecordBatch.from_arrays([*out, pa.array(place), pa.array(np.full(n, task, np.int32))], names=out_names)

    schema = StructType([*rows.schema.fields, StructField("place", LongType()), StructField("task", IntegerType())])
    out_names = schema.names
    parts = checkpointed(rows.repartitionByRange(*[F.col(c) for c in (key, *order)]).sortWithinPartitions(key, *order).mapInArrow(run, schema))

    # The last row of each task, to carry on the key that may go on in the next: one row a task.
    ends = parts.groupBy("task").agg(F.max(F.struct(key, "place", *names)).alias("end")).orderBy("task").collect()
    carry, last, count, sums = [], None, 0, [0] * len(names)
    for (_, end), following in zip(ends, ends[1:]):
        if end[0] != last:
            last, count, sums = end[0], 0, [0] * len(names)
        factors = [pow(base, count, prime) for base, prime in terms.values()]
        sums = [(s + f * x) % prime for s, f, x, (_, prime) in zip(sums, factors, end[2:], terms.values())]
        count += end[1]
        carry.append((following["task"], last, count, *sums, *[pow(base, count, prime) for base, prime in terms.values()]))
    before = rows.sparkSession.createDataFrame(
        carry, ", ".join(["_task int", "_key long", "_place long", *[f"_sum{i} long" for i in range(len(names))], *[f"_shift{i} long" for i in range(len(names))]])
    )
    met = parts.join(F.broadcast(before), (parts["task"] == before["_task"]) & (parts[key] == before["_key"]), "left")
    whole = {
        name: F.when(F.col("_key").isNull(), F.col(name)).otherwise((F.col(f"_sum{i}") + F.col(f"_shift{i}") * F.col(name)) % terms[name][1])
        for i, name in enumerate(names)
    }
    whole["place"] = F.col("place") + F.coalesce("_place", F.lit(0))
    return met.select(*[whole.get(c, F.col(c)).alias(c) for c in (*rows.columns, "place")])
