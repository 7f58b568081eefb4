"""Late log rows worked into a stored history leave the tables that a full replay gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import runs
from ledgerlens.operators.replay import ReplaySpec, latest_versions, replay
from ledgerlens.plans.history import INSTRUMENT
from ledgerlens.schemas import CHANGE_LOG
from ledgerlens.sources import sinks
from ledgerlens.sources.catalog import ParquetCatalog
from oracle import diff, rows_of_spark


def _stored(spark, path):
    return [rows_of_spark(sinks.read_snapshot(spark, f"{path}/{name}")) for name in ("versions", "rejects")]


def _effects(before, after):
    """Affected versions by (key, action, time), from two whole version tables."""
    old, new = ({(r.logkey, r.logaction, r.logdatetime): tuple(r) for r in v.collect()} for v in (before, after))
    return {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_late_rows_of_the_log_equal_a_full_replay(spark, data_dir, name, tmp_path):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        pytest.skip(f"no {name} tables")
    log = ParquetCatalog(spark, root).read("change_log")
    late = log.where("loghostname = 'wks-007'")
    on_time = log.where("NOT loghostname <=> 'wks-007'")
    path = str(tmp_path / "history")
    runs.store_history_snapshot(on_time, "Instrument", path)
    got = {(r.logkey, r.logaction, r.logdatetime): r.effect for r in runs.restate_history(log, late, "Instrument", path).collect()}
    whole = replay(log, INSTRUMENT)
    for stored, want in zip(_stored(spark, path), (whole.versions, whole.rejects)):
        assert stored == rows_of_spark(want), diff(stored, rows_of_spark(want))
    assert got == _effects(replay(on_time, INSTRUMENT).versions, whole.versions) and got
    # Working the same rows in again changes nothing.
    assert runs.restate_history(log, late, "Instrument", path).count() == 0


def _log(spark, rows):
    """Made-up log rows of (seqno, key, action, column, value, day)."""
    made = [
        {"seqno": n, "logtable": "Instrument", "tablekey1": key, "tablekey2": "", "logaction": action, "logcolumn": column, "aftervalue": value,
         "logdatetime": dt.datetime(2025, 1, day), "loghostname": "h", "logusername": "u"}
        for n, key, action, column, value, day in rows
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in CHANGE_LOG.fields) for r in made], CHANGE_LOG)


def test_each_kind_of_late_row(spark, tmp_path):
    on_time = [
        (10, "A", "UPDATE", "price", "5", 3), (11, "A", "UPDATE", "market", "HK", 4),  # no INSERT yet
        (20, "B", "INSERT", "price", "1", 1), (21, "B", "UPDATE", "market", "US", 5), (22, "B", "UPDATE", "price", "3", 7),
        (30, "C", "INSERT", "price", "1", 1), (31, "C", "UPDATE", "price", "2", 2),
        (40, "D", "INSERT", "price", "none", 1), (41, "D", "UPDATE", "price", "2", 5),  # refused, and so is its update
        (50, "E", "INSERT", "price", "9", 1),
    ]
    late = [(90, "A", "INSERT", "price", "4", 2), (91, "B", "UPDATE", "price", "2", 3), (92, "C", "INSERT", "price", "bad", 1),
            (93, "C", "INSERT", "lotSize", "bad", 1), (94, "D", "UPDATE", "market", "HK", 3)]
    path, log = str(tmp_path / "history"), _log(spark, on_time + late)
    runs.store_history_snapshot(_log(spark, on_time), "Instrument", path)
    # One row at a time, each with the log as it is by then.
    for n in range(1, len(late) + 1):
        runs.restate_history(_log(spark, on_time + late[:n]), _log(spark, late[n - 1:n]), "Instrument", path)
    whole = replay(log, INSTRUMENT)
    assert _stored(spark, path) == [rows_of_spark(whole.versions), rows_of_spark(whole.rejects)]
    now = {(r.logkey, r.logdatetime.day): (r.market, None if r.price is None else float(r.price)) for r in whole.versions.collect()}
    assert now[("A", 4)] == ("HK", 5.0) and now[("B", 5)] == ("US", 2.0) and ("D", 5) not in now


def test_one_code_in_two_markets_has_two_histories(spark):
    rows = _log(spark, [(1, "X", "INSERT", "price", "1", 1), (2, "X", "INSERT", "price", "7", 2), (3, "X", "UPDATE", "currency", "HKD", 3),
                        (4, "X", "UPDATE", "price", "8", 4), (5, "X", "UPDATE", "price", "8", 5)])
    market = F.when(F.col("seqno").isin(1, 3), "HK").when(F.col("seqno").isin(2, 4), "US")
    spec = ReplaySpec("Instrument", INSTRUMENT.schema, key=("tablekey1", "tablekey2"))
    out = replay(rows.withColumn("tablekey2", market), spec)
    got = {(r.logkey.tablekey2, r.logdatetime.day): float(r.price) for r in out.versions.collect()}
    assert got == {("HK", 1): 1.0, ("HK", 3): 1.0, ("US", 2): 7.0, ("US", 4): 8.0}
    assert [(r.logkey.tablekey2, r.error) for r in out.rejects.collect()] == [("", "orphan_update")]
    assert {(r.logkey.tablekey2, r.logdatetime.day) for r in latest_versions(out.versions).collect()} == {("HK", 3), ("US", 4)}
