"""Stored versions: what is kept, what goes, and what a stop midway leaves. All rows are made up."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from modelyard.plans import retention as R
from modelyard.sources.lake import Lake, stored, temporary_tables

EARLY, LATE = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
PREDICTIONS = "_environment string, _batch_id string, _gold_version long, _model_name string, _model_version string"
EVENTS = "model_name string, alias string, model_version string, model_run_id string, approved_by string, moved_ts timestamp"


@pytest.fixture
def stores(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("prod", b, v, f"C{i}") for b, v in (("b1", 0), ("b1", 1), ("b1", 2), ("b1", 10), ("a b/=%", 3)) for i in range(3)]
    features = spark.createDataFrame([*rows, ("dev", "b1", 0, "C9")], "environment string, batch_id string, gold_version long, customerID string")
    models = spark.createDataFrame([("m", str(v), float(v)) for v in (1, 2, 9, 10)], "model_name string, model_version string, intercept double")
    store, saved = R.feature_store(spark, root, features.schema), R.model_store(spark, root, models.schema)
    store.write(features.filter("gold_version < 2"))
    store.write(features.filter("gold_version >= 2"))
    saved.write(models)
    predictions = spark.createDataFrame([("prod", "b1", 1, "m", "2")] * 3, PREDICTIONS)
    events = spark.createDataFrame([("m", "production", "1", "r1", None, EARLY), ("m", "production", "9", "r9", None, LATE)], EVENTS)
    return Lake(spark, f"{root}/lake"), store, saved, predictions, events


def left(store):
    return {tuple(r) for r in store.versions().collect()}


def folders(store):
    return len(list(Path(store.root).glob("versions/*/part=*")))


def test_needed_versions_stay_and_all_others_go(spark, stores):
    lake, store, saved, *use = stores
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in R.retire_versions(lake, store, saved, *use).collect()}
    none, newest = (False, False, False, False), (False, False, True, True)
    assert got == {
        ("prod", "b1", "0"): none, ("prod", "b1", "1"): (True, False, False, True), ("prod", "b1", "2"): none,
        ("prod", "b1", "10"): newest, ("prod", "a b/=%", "3"): newest, ("dev", "b1", "0"): newest,
        (None, "m", "1"): none, (None, "m", "2"): (True, False, False, True), (None, "m", "9"): (False, True, False, True),
        (None, "m", "10"): newest,
    }
    kept = {("prod", "b1", 1), ("prod", "b1", 10), ("prod", "a b/=%", 3), ("dev", "b1", 0)}
    assert left(store) == kept and left(saved) == {("m", "2"), ("m", "9"), ("m", "10")}
    assert folders(store) == 4 and folders(saved) == 3
    assert store.read().count() == 10
    assert R.retire_versions(lake, store, saved, *use).filter("NOT kept").isEmpty()
    assert left(store) == kept


def test_a_running_job_keeps_what_it_reads(spark, stores):
    lake, store, saved, *use = stores
    read = spark.createDataFrame([("gold", "prod", "b1", "0")], "kind string, environment string, name string, version string")
    with R.in_use(lake, "job-1", read):
        R.retire_versions(lake, store, saved, *use)
        assert ("prod", "b1", 0) in left(store) and ("prod", "b1", 2) not in left(store)
    R.retire_versions(lake, store, saved, *use)
    assert ("prod", "b1", 0) not in left(store)


def test_a_stop_midway_loses_nothing_kept(spark, stores):
    lake, store, saved, *use = stores
    made, store._made = store._made, []  # as if the run ended after it had recorded what goes
    R.retire_versions(lake, store, saved, *use)
    assert folders(store) == 6 and len(left(store)) == 4
    store._made = made
    R.retire_versions(lake, store, saved, *use)
    assert folders(store) == 4 and len(left(store)) == 4


def test_temporary_tables_are_deleted(spark):
    with temporary_tables(spark):
        rows = stored(spark.range(3))
        path = Path(rows.inputFiles()[0].removeprefix("file:")).parent
        assert rows.count() == 3 and path.exists()
    assert not path.exists()
