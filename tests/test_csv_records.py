"""CSV records across lines and blocks, against a plain parser of the whole file."""

import random
import tempfile
from pathlib import Path

import pytest

from modelyard.sources.csv_records import csv_records, read_csv

PIECES = ["a", "é", " ", ",", '"', '""', "\n", "\n\n", "\r\n", "\r", "x,y", "word", "\\", '\\"', "#", "'", "\t", " "]


def field(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or any(c in value for c in ',"\r\n') else value


def made_up(n, seed):
    draw = random.Random(seed)
    rows = [tuple(None if draw.random() < 0.2 else "".join(draw.choices(PIECES, k=draw.choice([0, 1, 3, 12]))) for _ in range(3)) for _ in range(n)]
    return [(str(i), *r) for i, r in enumerate(rows)]


def written(rows, end="\n", names="id,x,y,z"):
    """The file's text and the line on which each record starts."""
    text, starts = names + end, []
    for r in rows:
        starts.append(text.count("\n") + 1)
        text += ",".join(map(field, r)) + end
    return text, starts


@pytest.fixture
def small_blocks(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("size", [23, 400, 1 << 27])
def test_blocks_change_nothing(spark, small_blocks, size):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = made_up(60, 4)
    # Made-up records: one goes on over many blocks, one ends the file.
    rows += [("60", 'long "quoted", \n' * 40, None, "end"), ("61", "\n", "", "last\n")]
    text, starts = written(rows)
    (folder / "a.csv").write_bytes(text.encode())
    small_blocks(size)
    got = {r["id"]: (r["first_line"], r["id"], r["x"], r["y"], r["z"]) for r in read_csv(spark, str(folder), ["id", "x", "y", "z"]).collect()}
    assert got == {r[0]: (s, *r) for r, s in zip(rows, starts)}


def test_headers_of_their_own_and_windows_line_ends(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "a.csv").write_bytes(written([("1", "p", None, "q\r\nr")], "\r\n")[0].encode())
    (folder / "b.csv").write_bytes(b'y,"id",more\n"two\nlines",2,x\n\n,3,\n')
    (folder / "c.csv").write_bytes(b"id,x\n")
    (folder / "d.csv").write_bytes(b"")
    got = {tuple(r) for r in read_csv(spark, str(folder), ["id", "y", "z"]).select("first_line", "id", "y", "z").collect()}
    assert got == {(2, "1", None, "q\r\nr"), (2, "2", "two\nlines", None), (5, "3", None, None)}


def test_an_open_quote_keeps_the_rest_as_one_record(spark, small_blocks):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "a.csv").write_text('id\n1\n"broken\n2\n3\n')
    small_blocks(4)
    assert sorted(tuple(r) for r in csv_records(spark, str(folder)).select("first_line", "value").collect()) == [(1, "id"), (2, "1"), (3, '"broken\n2\n3')]
