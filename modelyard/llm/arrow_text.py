"""Run numpy code over whole texts inside Spark tasks.

``map_texts`` hands each Arrow batch of texts to a function and keeps chosen columns
beside its results; ``byte_blocks`` views those texts as one byte array with offsets, in
small pieces, so that temporary arrays stay small however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Small enough for the temporary arrays of a block to stay in the processor's cache.
BLOCK_BYTES = 1 << 16

_codes = np.arange(256, dtype=np.uint8)
#: A-Z to lower case; every other byte stays.
LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)
#: Digits, letters and every byte of a character beyond ASCII belong to words.
IN_WORD = ((LOWER >= 0x30) & (LOWER <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (LOWER >= 0x80)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str] | None,
    fields: Sequence[StructField],
    start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
) -> DataFrame:
    """One output row per input row: ``row`` (a struct of the kept columns; None keeps
    all) and ``fields``, computed from the texts of a batch.

    ``start`` runs once per task and returns the function from a string array to one
    array per field. Because the kept columns travel inside a struct, they may have any
    names. A NULL text reaches the function as NULL.
    """
    names = list(df.columns if keep is None else keep)
    inside = text in names
    packed = df.select(
        F.struct(*[F.col(quoted(c)) for c in names]).alias("row"),
        *([] if inside else [F.col(quoted(text)).alias("text")]),
    )
    schema = StructType([packed.schema["row"], *fields])
    at = names.index(text) if inside else None
    out_names = ["row", *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            rows = batch.column(0)
            texts = batch.column(1) if at is None else rows.field(at)
            yield pa.RecordBatch.from_arrays([rows, *work(texts)], names=out_names)

    return packed.mapInArrow(run, schema)


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for consecutive rows of at most ``limit`` bytes together;
    a longer text forms a block of its own. NULL counts as an empty text."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of True, cut where a new text begins."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1
