"""Reruns with changed input, plans built in another time zone, streams by URL, and small hand-worked jobs."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import history, tables
from ledgerlens.schemas import CHANGE_LOG, QUEUED_ORDERS
from ledgerlens.sources import sinks
from ledgerlens.streaming import queue_totals


class OneTable:
    """A catalog that answers every name with one table."""

    def __init__(self, df):
        self.df = df

    def read(self, name, schema=None):
        return self.df


def test_a_rerun_replaces_partitions_that_become_empty(spark, tmp_path):
    path = str(tmp_path / "daily")
    rows = spark.createDataFrame([(1, "L"), (2, "O")], "n int, kind string")
    sinks.replace_owned(rows, path, {"day": "2025-12-30"}, ["kind"])
    sinks.replace_owned(rows, path, {"day": "2025-12-31"}, ["kind"])
    sinks.replace_owned(rows.where("kind = 'L'"), path, {"day": "2025-12-31"}, ["kind"])
    left = {(str(r.day), r.kind) for r in spark.read.parquet(path).collect()}
    assert left == {("2025-12-30", "L"), ("2025-12-30", "O"), ("2025-12-31", "L")}


def test_old_rejects_go_when_a_rerun_has_none(spark, tmp_path):
    path = str(tmp_path / "rejects")
    bad = spark.createDataFrame([("k", "INSERT")], "logkey string, phase string")
    assert not sinks.write_when_any(bad.limit(0), path, {"logtable": "A"}, ["phase"])
    assert not sinks.path_exists(spark, path)
    assert sinks.write_when_any(bad, path, {"logtable": "A"}, ["phase"])
    assert sinks.write_when_any(bad, path, {"logtable": "B"}, ["phase"])
    assert not sinks.write_when_any(bad.limit(0), path, {"logtable": "A"}, ["phase"])
    assert [r.logtable for r in spark.read.parquet(path).collect()] == ["B"]


@pytest.fixture
def far_east(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Hong_Kong")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


@pytest.mark.parametrize("name", ["eligible_orders", "count_rows", "filter_compare_orders", "instrument_as_of"])
def test_cutoffs_do_not_move_with_the_machines_time_zone(spark, small, name, request):
    here = sorted(map(tuple, getattr(jobs, name)(spark, small).collect()), key=str)
    request.getfixturevalue("far_east")
    there = getattr(jobs, name)(spark, small)
    assert sorted(map(tuple, there.collect()), key=str) == here


@pytest.mark.parametrize("name", [
    "filter_compare_orders", "filter_like_subaccount", "filter_in_markets", "filter_between_amounts",
    "filter_any_of_groups", "filter_orders_by_date",
])
def test_filters_reach_the_scan(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert pushed.replace("IsNotNull", "").strip("(), ")


@pytest.mark.parametrize("as_url", [False, True])
def test_a_folder_of_parts_is_streamed_by_path_and_by_url(spark, small, tmp_path, as_url):
    root = tmp_path / "tables"
    orders = spark.read.schema(QUEUED_ORDERS).parquet(f"{small}/queued_orders.parquet")
    orders.repartition(3).write.parquet(str(root / "queued_orders.parquet"))
    got = queue_totals.run_queue_totals(
        spark, root.as_uri() if as_url else str(root), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert got.count() == queue_totals.queue_totals(orders).count() > 0


def test_resent_messages_are_counted_once_and_their_extra_rows_apart(spark):
    at = dt.datetime(2025, 12, 1, 9)
    rows = [(at, "h1", "a"), (at, "h1 ", "a"), (at, "h1", "a "), (at, "h1", "b"), (at, "H1", "b"), (at, "h2", "c"), (at, "h2", "c")]
    df = spark.createDataFrame(rows, "mqdatetime timestamp_ntz, hostname string, orderrefid string")
    got = {tuple(r) for r in tables.resent_order_messages(OneTable(df)).collect()}
    assert got == {("h1", at.date(), 1, 2), ("h2", at.date(), 1, 1)}


def test_field_history_joins_equal_values_and_ends_replaced_ones(spark):
    def cell(n, action, column, value, day):
        row = {f.name: None for f in CHANGE_LOG.fields} | {
            "seqno": n, "logtable": "Instrument", "tablekey1": "Q1", "logcolumn": column, "logaction": action,
            "aftervalue": value, "logdatetime": dt.datetime(2025, 1, day), "loghostname": "h", "logusername": "u",
        }
        return tuple(row[f.name] for f in CHANGE_LOG.fields)

    log = spark.createDataFrame([
        cell(1, "INSERT", "Instrument", "Q1", 1), cell(2, "INSERT", "CName", "old", 1),
        cell(3, "UPDATE", "CName", "old", 2), cell(4, "UPDATE", "CName", "new", 3), cell(5, "INSERT", "Instrument", "Q1", 4),
    ], CHANGE_LOG)
    got = history.instrument_field_history(OneTable(log)).where("column = 'cname'").orderBy("valid_from")
    assert [(r.value, r.valid_from.day, r.valid_to.day) for r in got.collect()] == [("old", 1, 3), ("new", 3, 4)]
    same = history.instrument_field_history(OneTable(log)).where("column = 'instrument'").collect()
    assert [(r.value, r.valid_from.day, r.valid_to) for r in same] == [("Q1", 1, None)]
