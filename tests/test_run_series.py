"""Runs over several as-at dates equal one run per date, and their breaks age as a plain walk over the dates says."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reports, run_series
from ledgerlens.plans.reconciliation import BALANCE_TYPES, CASH_COLUMNS, RunDates, reconcile_cash, source_account_map
from ledgerlens.sources.catalog import ParquetCatalog, Sides
from oracle import diff, rows_of_spark
from test_reconcile import _acct, _cash_sides, _mv


class OfDate(ParquetCatalog):
    """A target whose balances are those of one day."""

    def on(self, date: dt.date) -> OfDate:
        self.date = date
        return self

    def read(self, name, schema=None):
        if name in ("cash_accounts", "position_accounts"):
            return super().read(f"{name}_daily").where(F.col("asatdate") == F.lit(self.date)).drop("asatdate")
        return super().read(name, schema)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_runs_and_break_aging(spark, data_dir, tmp_path, tables):
    root, out = os.path.join(data_dir, tables), str(tmp_path / "runs")
    if not os.path.isdir(root):
        pytest.skip(f"no {tables} tables")
    sides = Sides.one_folder(spark, root)
    reports.store_runs(sides, out)
    days = reports.target_dates(sides)
    stored = spark.read.parquet(out).cache()
    seen: dict[tuple, list[int]] = {}
    for i, day in enumerate(days):
        one = Sides(source=sides.source, target=OfDate(spark, root).on(day))
        want = reports.daily_reconciliation(one, RunDates(day)).cache()
        got = stored.where(F.col("asatdate") == F.lit(day)).select(*reports.DAILY_COLUMNS)
        assert (a := rows_of_spark(got)) == (b := rows_of_spark(want)), diff(a, b)
        for r in stored.where((F.col("asatdate") == F.lit(day)) & (F.col("status") != "matched")).collect():
            key = (r.clntcode, r.accounts, r.ccy, r.instrument, r.marketid)
            if r.status == "target_only":
                key = (r.ttl_clientid, str(r.ttl_accountseq), r.ttl_currencyid, r.ttl_instrument, r.ttl_marketid)
            seen.setdefault((r.domain, r.balancetype, *key), []).append(i)
    want = set()
    for key, at in seen.items():
        at = sorted(set(at))
        for first in (i for i in at if i - 1 not in at):
            last = next(i for i in range(first, len(days)) if i + 1 not in at)
            want.add((*key, days[first], days[last], last - first + 1, last == len(days) - 1))
    got = [tuple(r) for r in reports.break_aging(stored).collect()]
    assert len(got) == len(want) and set(got) == want

    # A rerun of one date replaces that date and leaves the others.
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")}
    reports.store_runs(sides, out, [days[1]])
    after = {f: d for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")}
    assert {d.rsplit("=")[-1] for f, d in after.items() if f not in before} == {str(days[1])}
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(stored)
    stored.unpersist()


def test_dated_rows_are_not_moved_to_be_compared(spark, small, tmp_path, monkeypatch):
    """Balances are moved by client, before they are multiplied by dates and types."""
    plans = []
    monkeypatch.setattr(reports.sinks, "replace_partitions", lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    reports.store_runs(Sides.one_folder(spark, small), str(tmp_path / "runs"))
    moves = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not [line for line in moves if "asatdate" in line]


def test_repeated_and_partly_missing_lines_on_dates(spark):
    """Repeats on both sides, types that only one side has, and lines that begin between two dates."""
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
    sides = _cash_sides(
        spark,
        movements=[
            _mv("K1", "RMB", "3"), _mv("K1", "CNY", "4"), _mv("K1", "CNY", "2", "O", dt.date(2025, 6, 9)),  # two lines, one key
            _mv("K2", "USD", "9"), _mv("K2", "USD", "1", when=dt.date(2025, 6, 30)), _mv("K2", "USD", None, "D"),
            _mv("K3", "USD", "5", when=dt.date(2025, 6, 2)), _mv("K4", "USD", "5"),
        ],
        types=[("K1", "CASH", "N", "N", "Yes"), ("K1", "CUST", "N", "N", "Yes"), ("K2", "CASH", "N", "N", "Yes"),
               ("K3", "CASH", "N", "N", "Yes"), ("K4", "OTHR", "N", "N", "Yes")],
        settlement=[],
        accounts=[_acct("K1", 1, "CNY", "8"), _acct("K1 ", 1, "CNY", "6"), _acct("K1", 1, "CNY", None),
                  _acct("K2", 1, "USD", "7", (1, 1, 0, 0, 0, 0)), _acct("K2", 1, "USD", "7", (1, -2, 0, 0, 0, 0)),
                  _acct("K3", 1, "USD", "5"), _acct("K5", 1, "USD", "0"), _acct("K5", 1, "USD", "0")],
        issues=[("K1", "CNY", Decimal(-6), "seen"), ("K1", "CNY", Decimal(6), "seen twice"), ("K1", "CNY", Decimal(4), None)],
    )
    tables = sides.source.tables
    tables["cash_accounts_daily"] = tables["cash_accounts"].drop("lastupdate").withColumn("asatdate", F.explode(F.array(F.lit(first), F.lit(last))))
    accounts = run_series.client_accounts(source_account_map(sides))
    got = run_series.cash_on_dates(sides, accounts, [first, last], dt.datetime(2025, 1, 1)).cache()
    for day in (first, last):
        want = reconcile_cash(sides, BALANCE_TYPES, RunDates(day, dt.datetime(2025, 1, 1))).select("balancetype", *CASH_COLUMNS)
        a, b = rows_of_spark(got.where(F.col("asatdate") == F.lit(day)).select(want.columns)), rows_of_spark(want)
        assert a == b, diff(a, b)
    got.unpersist()
