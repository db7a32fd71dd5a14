"""The table of a real landing folder across replaced files, restarts and stops. All lines are made up."""

import os
import tempfile
from pathlib import Path

import pytest

from modelyard.streaming.landing_table import LandingTable


@pytest.fixture
def landing(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (root / "in" / "day 1+").mkdir(parents=True)
    return root / "in", lambda: LandingTable(spark, str(root / "in"), str(root / "table"), ["id", "x"])


def put(path, text, seconds):
    path.write_text(text)
    os.utime(path, (seconds, seconds))


def run(table):
    table.start().awaitTermination()
    return sorted((Path(r[0]).name, *r[1:]) for r in table.current().collect())


def test_replaced_files_over_restarts(landing):
    folder, table = landing
    put(folder / "a.csv", 'id,x\n1,\n1,\n2,""\n', 1_000)
    put(folder / "day 1+" / "b é%20.csv", "x,id\np,3\n", 1_000)
    put(folder / "_hidden.csv", "id,x\n9,9\n", 1_000)
    put(folder / "empty.csv", "", 1_000)
    run(table())
    assert {*map(tuple, table().current().select("id", "x").collect())} == {("1", None), ("2", ""), ("3", "p")}
    assert table().current().count() == 4
    put(folder / "a.csv", "id,x\n1,new\n", 2_000)  # replaced in place
    put(folder / "c.csv", "id,x\n5,late\n", 500)  # new, with an old time
    second = [("a.csv", 2, "1", "new"), ("b é%20.csv", 1, "3", "p"), ("c.csv", 1, "5", "late")]
    assert run(table()) == second
    assert run(table()) == second
    assert table().files().filter("batch > 1").isEmpty()
    put(folder / "a.csv", "", 3_000)  # emptied
    assert run(table()) == second[1:]


def test_a_repeated_batch_shows_no_line_twice(spark, landing):
    folder, table = landing
    put(folder / "a.csv", "id,x\n1,p\n", 1_000)
    versions = spark.createDataFrame([(str(folder / "a.csv"), 1_000, 11)], "p string, t long, s long")
    size = (folder / "a.csv").stat().st_size
    versions = versions.selectExpr("p AS file_path", "timestamp_seconds(t) AS modified_ts", f"CAST({size} AS long) AS size_bytes")
    table().take_in(versions, 0)
    table().take_in(versions, 0)  # as after a stop before the stream noted the batch as done
    assert [tuple(r)[1:] for r in table().current().collect()] == [(1, "1", "p")]
    stale = versions.withColumn("size_bytes", versions["size_bytes"] + 1)  # listed, then replaced before it was read
    table().take_in(stale, 1)
    assert table().current().count() == 1
