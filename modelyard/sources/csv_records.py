"""CSV records of files of any size, with line breaks, commas and quotes inside fields.

A line break ends a record only outside quotes, and a block in the middle of a file doesn't show
whether it begins inside them. So the first pass counts the quotes of each block; their running
parity tells how every block begins, and all blocks are then cut into records at once. Only a
record that crosses the end of a block is put together from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from modelyard.sources.lake import stored

FILE_IDENTITY = ("file_path", "modified_ts", "size_bytes")
BLOCK = ("file_path", "block_start")
#: Stands for a field without even quotes while a record is parsed; no real text is just this.
NOTHING = "\0\0nothing\0\0"


def _lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line, in order within its block, with the file and the start of the block."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path if isinstance(path, str) else list(path)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def _block_states(lines: DataFrame) -> DataFrame:
    """One row per block: the lines before it, whether it begins inside quotes, and which record
    reaches into it and out of it, named by the block in which that record begins."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(quotes % 2).alias("odd_lines")
    )
    order = Window.partitionBy("file_path").orderBy("block_start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumns({
        "lines_before": F.coalesce(F.sum("lines").over(before), F.lit(0)),
        "inside": F.coalesce(F.sum("odd_lines").over(before), F.lit(0)) % 2 == 1,
    })
    # A block that begins inside quotes and has no line with an odd number of them is all one record.
    begins = F.when(~(F.col("inside") & (F.col("odd_lines") == 0)), F.col("block_start"))
    return known.select(*BLOCK, "lines_before", "inside", F.max(begins).over(before).alias("record_in"), F.max(begins).over(order).alias("record_out"))


def csv_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """(file_path, modified_ts, size_bytes, first_line, value): the text of each record of the CSV
    files in ``path``, quotes and inner line breaks included, and the number of the line on which
    it starts. Every line feed ends a line, and the first line is 1.

    A record has to fit into memory, a file doesn't. The states of the blocks, one row for each
    (128 MB of input by default), are sent to all tasks. The files mustn't change meanwhile.
    """
    lines = _lines(spark, path)
    states = F.broadcast(stored(_block_states(lines)).withColumnsRenamed({"file_path": "_path", "block_start": "_start"}))
    placed = lines.join(states, (F.col("file_path") == F.col("_path")) & (F.col("block_start") == F.col("_start")), "left").select(
        *FILE_IDENTITY, "block_start",
        F.coalesce("lines_before", F.raise_error(F.lit("a CSV file changed while it was read")).cast("long")).alias("lines_before"),
        "inside", "record_in", "record_out", "value",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None  # the current block
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, paths = batch.column(3), batch.column(0)
            new = np.ones(batch.num_rows, bool)
            new[1:] = pc.or_(pc.not_equal(starts[1:], starts[:-1]), pc.not_equal(paths[1:], paths[:-1])).to_numpy(zero_copy_only=False)
            begins = np.flatnonzero(new).tolist()
            for a, b in zip(begins, [*begins[1:], batch.num_rows]):
                part = batch.slice(a, b - a)
                block = (paths[a].as_py(), starts[a].as_py())
                if at is None or at.block != block:
                    if at is not None:
                        yield from at.rest()
                    at = _Cutter(block, part)
                yield from at.records(part)
        if at is not None:
            yield from at.rest()

    schema = StructType([*[placed.schema[c] for c in FILE_IDENTITY], StructField("first_line", LongType()), StructField("piece_of", LongType()), placed.schema["value"]])
    cut = placed.mapInArrow(run, schema)
    pieces = (
        cut.filter("piece_of IS NOT NULL").groupBy(*FILE_IDENTITY, "piece_of")
        .agg(F.array_sort(F.collect_list(F.struct("first_line", "value"))).alias("p"))
        .select(*FILE_IDENTITY, F.col("p")[0]["first_line"].alias("first_line"), F.array_join(F.col("p.value"), "\n").alias("value"))
    )
    return cut.filter("piece_of IS NULL").drop("piece_of").union(pieces)


class _Cutter:
    """Cuts the lines of one block into records; keeps the lines of one that is still open."""

    def __init__(self, block: tuple[str, int], first: pa.RecordBatch):
        self.block = block
        self.identity = first.slice(0, 1).select([0, 1, 2])
        before, self.inside, piece, self.out = (first.column(i)[0].as_py() for i in (4, 5, 6, 7))
        self.line = before + 1
        self.piece = piece if self.inside else None
        self.open: list[str] = []
        self.open_line = self.line

    def _batch(self, lines: list[int], pieces: list[int | None], values: pa.Array) -> pa.RecordBatch:
        same = pa.array(np.zeros(len(lines), np.int32))
        return pa.RecordBatch.from_arrays(
            [*[c.take(same) for c in self.identity.columns], pa.array(lines, pa.int64()), pa.array(pieces, pa.int64()), values],
            names=[*FILE_IDENTITY, "first_line", "piece_of", "value"],
        )

    def records(self, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = part.column(8)
        odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False) % 2
        inside = (np.cumsum(odd) + self.inside) % 2 == 1  # after each line
        was = np.concatenate(([self.inside], inside[:-1])).astype(bool)
        whole = ~was & ~inside
        if self.open or self.piece is not None:
            whole[0] = False
        numbers = self.line + np.arange(len(values))
        if whole.any():
            yield self._batch(numbers[whole], [None] * int(whole.sum()), values.filter(pa.array(whole)))
        lines, pieces, texts = [], [], []
        for i in np.flatnonzero(~whole).tolist():
            if not self.open:
                self.open_line = int(numbers[i])
            self.open.append(values[i].as_py())
            if not inside[i]:
                lines.append(self.open_line)
                pieces.append(self.piece)
                texts.append("\n".join(self.open))
                self.open, self.piece = [], None
        if lines:
            yield self._batch(lines, pieces, pa.array(texts, values.type))
        self.inside, self.line = bool(inside[-1]), self.line + len(values)

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What is still open at the end of the block goes on in the next one."""
        if self.open:
            yield self._batch([self.open_line], [self.out], pa.array(["\n".join(self.open)]))


def read_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The records of headed CSV files: file_path, modified_ts, size_bytes, first_line, and
    ``columns`` as text, found by name in the header of each file.

    White space is kept. An empty field is NULL, two quotes are an empty text, and a column that
    a file lacks is NULL. Blank lines between records are skipped.
    """
    records = csv_records(spark, path)
    return by_name(records, headers(records), columns)


def headers(records: DataFrame) -> DataFrame:
    """(file_path, modified_ts, size_bytes, names): the fields of each file's first record,
    written once. Only the number of columns of the widest header reaches the driver."""
    first = stored(records.filter("first_line = 1").select(*FILE_IDENTITY, _unended("value").alias("header")))
    width = (first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))))).first()[0] or 0) + 1
    return first.select(*FILE_IDENTITY, F.filter(fields_of("header", width), lambda n: n.isNotNull()).alias("names"), F.lit(width).alias("width"))


def by_name(records: DataFrame, heads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The records after the headers, with ``columns`` by name. The headers, one row for each file,
    are sent to all tasks."""
    width = (heads.agg(F.max("width")).first()[0]) or 1
    names = heads.select(*[F.col(c).alias(f"_{c}") for c in FILE_IDENTITY], "names")
    same = [F.col(c) == F.col(f"_{c}") for c in FILE_IDENTITY]
    rows = records.filter("first_line > 1").withColumn("value", _unended("value")).filter("value <> ''").join(F.broadcast(names), same)
    split = rows.select(*FILE_IDENTITY, "first_line", "names", fields_of("value", width).alias("fields"))
    return split.select(*FILE_IDENTITY, "first_line", *[F.get("fields", F.array_position("names", c).cast("int") - 1).alias(c) for c in columns])


def _unended(value: str):
    """Without the carriage return of a Windows line end."""
    return F.when(F.col(value).endswith("\r"), F.expr(f"left({value}, length({value}) - 1)")).otherwise(F.col(value))


def fields_of(record: str, width: int):
    """The first ``width`` fields of a record, as an array of text."""
    options = {
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "multiLine": "true",
        "maxCharsPerColumn": "-1", "nullValue": NOTHING,
    }
    parts = F.from_csv(record, ", ".join(f"_c{j} string" for j in range(width)), options)
    # Bound as a lambda variable, the parsed record is computed once for all of its fields.
    return F.transform(F.array(parts), lambda p: F.array(*[p[f"_c{j}"] for j in range(width)]))[0]
