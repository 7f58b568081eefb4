"""Stored runs and streams: round trips through fresh folders, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, runs
from ledgerlens.plans import history, reports
from ledgerlens.plans.history import INSTRUMENT
from ledgerlens.operators.replay import latest_versions, replay
from ledgerlens.schemas import CASH_REPORT_HEADER, CHANGE_LOG, QUEUED_ORDERS
from ledgerlens.sources import sinks
from ledgerlens.sources.catalog import ParquetCatalog, Sides
from ledgerlens.streaming import instrument_state, queue_totals


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_cash_report_is_headed_and_in_section_order(spark, small, tmp_path):
    sides = Sides.one_folder(spark, small)
    path = reports.export_cash_report(sides, str(tmp_path), "L")
    assert path.endswith("Cash_Ledger/2025-12-31")
    reports.export_cash_report(sides, str(tmp_path), "L")  # a rerun replaces the output
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    ranks, header = [], None
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        if lines:
            header = lines[0]
        for line in lines[1:]:
            reason = line.rsplit(",", 1)[-1]
            ranks.append(reason)
    assert header == ",".join(CASH_REPORT_HEADER)
    back = spark.read.option("header", True).csv(path)
    assert back.count() == reports.cash_report(sides, "L").count()
    # Sections appear in the order mismatch, source only, target only, matched.
    order = [r.reason for r in back.collect()]
    first_match = order.index("Match") if "Match" in order else len(order)
    assert all(x == "Match" for x in order[first_match:])


def test_empty_report_still_has_a_header(spark, tmp_path):
    empty = spark.createDataFrame([], "a string, section_rank int")
    sinks.write_report(empty, str(tmp_path / "r"), ["A"], ["section_rank"])
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(str(tmp_path / "r" / "part-*")))
    assert text.strip() == "A"


def test_daily_run_rerun_replaces_only_its_partitions(spark, small, tmp_path):
    sides = Sides.one_folder(spark, small)
    out = str(tmp_path / "daily")
    reports.run_daily_reconciliation(sides, out)
    first = _rows(spark.read.parquet(out))
    reports.run_daily_reconciliation(sides, out)
    assert _rows(spark.read.parquet(out)) == first
    assert sum(first.values()) == reports.daily_reconciliation(sides).count()
    runs.store_reconciliation(sides, "Cash", "D", out)
    assert _rows(spark.read.parquet(out)) == first


def test_history_is_a_full_refresh_with_rejects_by_table_and_phase(spark, small, tmp_path):
    cat = ParquetCatalog(spark, small)
    v, r = str(tmp_path / "versions"), str(tmp_path / "rejects")
    any_rejects = runs.store_history(cat, "Instrument", v, r)
    runs.store_history(cat, "Instrument", v, r)
    stored = spark.read.parquet(v)
    assert stored.count() == history.instrument_versions(cat).count()
    assert len(stored.columns) == 2 + len(INSTRUMENT.schema.fields)
    if any_rejects:
        phases = {(x.logtable, x.phase) for x in spark.read.parquet(r).select("logtable", "phase").distinct().collect()}
        assert phases <= {("Instrument", "INSERT"), ("Instrument", "UPDATE")}


def test_checked_versions_split_valid_from_invalid(spark, small, tmp_path):
    cat = ParquetCatalog(spark, small)
    runs.store_checked_versions(cat, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok, bad = spark.read.parquet(str(tmp_path / "ok")), spark.read.parquet(str(tmp_path / "bad"))
    assert ok.count() + bad.count() == history.instrument_versions(cat).count()
    assert bad.where(F.size("problems") == 0).count() == 0


def test_version_validation_rules(spark):
    rows = spark.createDataFrame(
        [("A", "HK", "2025-01-01 00:00:00", "INSERT", "x"), ("A", "HK", "2025-01-01 00:00:00", "INSERT", "y"),
         (None, "HK", "2025-01-02 00:00:00", "INSERT", "z" * 4001), ("B", "HK", "2025-01-03 00:00:00", "UPDATE", "w")],
        "instrument string, market string, t string, logaction string, name string",
    ).withColumn("logdatetime", F.col("t").cast("timestamp_ntz")).drop("t")
    got = sorted((r.instrument or "-", r.valid, tuple(r.problems)) for r in history.version_table_validation(rows).collect())
    assert got == [("-", False, ("null_key", "too_long")), ("A", False, ("duplicate",)), ("A", False, ("duplicate",)),
                   ("B", True, ())]


def test_order_quarantine(spark, small, tmp_path):
    cat = ParquetCatalog(spark, small)
    runs.store_order_deltas(cat, str(tmp_path / "parsed"), str(tmp_path / "quarantine"))
    parsed = spark.read.parquet(str(tmp_path / "parsed"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert bad.count() == parsed.where(~F.col("cash_ok") | ~F.col("qty_ok")).count()


def test_append_and_merge(spark, small, tmp_path):
    cat = ParquetCatalog(spark, small)
    orders = cat.read("queued_orders")
    table = str(tmp_path / "orders")
    runs.append_orders(orders, table)
    before = set(os.listdir(table))
    runs.append_orders(orders.limit(3), table)
    assert before <= set(os.listdir(table))
    assert spark.read.parquet(table).count() == orders.count() + 3

    markets = cat.read("market_map")
    changes = spark.createDataFrame([("ZZ", "ZZX", "MAIN")], "market string, ttlmarketid string, ttlboardid string")
    path = str(tmp_path / "markets")
    runs.merge_by_key(changes, path, ["market"], initial=markets)
    once = _rows(sinks.read_snapshot(spark, path))
    runs.merge_by_key(changes, path, ["market"])
    assert _rows(sinks.read_snapshot(spark, path)) == once
    assert sum(once.values()) == markets.count() + 1


def _split_files(spark, root, name, schema, folder, order_col):
    """Write a table as several files, newest rows first, so a stream sees older rows late."""
    df = spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    cuts = df.selectExpr(f"percentile_approx({order_col}, array(0.33, 0.66))").first()[0]
    pieces = [df.where(F.col(order_col) > cuts[1]), df.where((F.col(order_col) > cuts[0]) & (F.col(order_col) <= cuts[1])),
              df.where(F.col(order_col) <= cuts[0])]
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(target)
    return df


def test_streamed_queue_totals_equal_the_batch_and_survive_restart(spark, small, tmp_path):
    orders = _split_files(spark, small, "queued_orders", QUEUED_ORDERS, str(tmp_path / "in"), "mqdatetime")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = queue_totals.run_queue_totals(spark, str(tmp_path / "in"), out, ckpt, max_files=1)
    want = _rows(queue_totals.queue_totals(orders))
    assert _rows(first) == want
    again = queue_totals.run_queue_totals(spark, str(tmp_path / "in"), out, ckpt, max_files=1)
    assert _rows(again) == want


def test_streamed_instrument_state_equals_latest_versions(spark, small, tmp_path):
    log = _split_files(spark, small, "change_log", CHANGE_LOG, str(tmp_path / "in"), "logdatetime")
    base = str(tmp_path / "s")
    state = instrument_state.run_instrument_state(
        spark, str(tmp_path / "in"), f"{base}/state", f"{base}/cells", f"{base}/ckpt", buckets=8, max_files=1
    )
    want = latest_versions(replay(log, INSTRUMENT).versions)
    assert _rows(state.select(*want.columns)) == _rows(want)
    restarted = instrument_state.run_instrument_state(
        spark, str(tmp_path / "in"), f"{base}/state", f"{base}/cells", f"{base}/ckpt", buckets=8, max_files=1
    )
    assert _rows(restarted.select(*want.columns)) == _rows(want)


@pytest.mark.parametrize("cells", [
    [("INSERT", "LotSize", "100", 0), ("INSERT", "Price", "n/a", 0)],                                # a late value rejects the only version
    [("INSERT", "LotSize", "100", 0), ("UPDATE", "Price", "2", 1), ("UPDATE", "ParValue", "?", 1)],  # or the current one
    [("UPDATE", "LotSize", "100", 0)],                                                               # no version was ever accepted
])
def test_streamed_state_forgets_rejected_versions(spark, tmp_path, cells):
    """Every made-up cell arrives in a file of its own; the state equals the batch replay after each."""
    for i, (action, column, value, hour) in enumerate(cells):
        row = (i, "Instrument", "A1", "HK", *[None] * 5, column, action, None, None, value, dt.datetime(2025, 3, 1, hour), "ws", "u", b"")
        spark.createDataFrame([row], CHANGE_LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "in/change_log.parquet"))
        state = instrument_state.run_instrument_state(
            spark, str(tmp_path / "in"), *(str(tmp_path / p) for p in ("state", "cells", "ckpt")), buckets=2)
        want = latest_versions(replay(spark.read.schema(CHANGE_LOG).parquet(str(tmp_path / "in/change_log.parquet")), INSTRUMENT).versions)
        assert _rows(state.select(*want.columns)) == _rows(want)


def test_job_functions_for_streams(spark, small):
    assert jobs.streaming_queue_totals(spark, small).columns == ["subaccountid", "orders", "cash_abs", "qty_abs"]
