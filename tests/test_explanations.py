"""Movements behind a mismatch and values of breaks, against a plain search over all rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from ledgerlens import jobs
from ledgerlens.functions.values import moment
from ledgerlens.operators.replay import latest_versions
from ledgerlens.plans import explanations, history
from ledgerlens.sources.catalog import ParquetCatalog, Sides
from oracle import _norm, diff, rows_of_spark

AS_AT = dt.date(2025, 12, 31)
BLANKS = "".join(map(chr, range(33)))
CURRENCIES = {"RMB": "CNY", "YEN": "JPY"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_missing_postings_equal_a_plain_search(spark, root):
    tables = ParquetCatalog(spark, root)
    markets = {r.market: r.ttlmarketid for r in tables.read("market_map").collect() if r.ttlmarketid}
    times = Counter((r.accountcode, r.defaulttradingacc) for r in jobs.account_map(spark, root).collect())
    summed = defaultdict(list)  # movements of every balance before accounts come in, by currency or instrument as stored
    for name in ("cash_movements", "position_movements"):
        for r in tables.read(name).collect():
            if r.accountnature == "client" and r.movedate <= AS_AT and r.clntcode is not None and r.clntcode[:1] not in ("C", "c"):
                client = r.clntcode.strip(BLANKS)
                if name == "cash_movements":
                    summed["Cash", r.balancetype, client, None, r.ccy].append(r)
                elif r.market in markets:
                    summed["Instrument", r.balancetype, client, markets[r.market], r.instrument].append(r)
    by_key = defaultdict(list)
    for (domain, kind, client, market, stored), rows in summed.items():
        shown = stored and (stored.strip(BLANKS) if domain == "Instrument" else CURRENCIES.get(stored, stored))
        by_key[domain, kind, client, market, shown].append(rows)
    want = Counter()
    for m in jobs.daily_reconciliation_run(spark, root).where("status = 'mismatch' AND accounts IS NOT NULL").collect():
        if m.balance is None or m.ttl_balance is None:
            continue
        n = times[m.clntcode, m.accounts]
        for rows in by_key[m.domain, m.balancetype, m.clntcode, m.marketid, m.ccy if m.domain == "Cash" else m.instrument]:
            if sum(r.amount or 0 for r in rows) * n == m.balance:
                found = Counter((r.movedate, r.amount) for r in rows
                                if r.amount is not None and abs(m.balance - r.amount * n) == abs(m.ttl_balance))
                want.update((m.domain, m.balancetype, m.clntcode, m.accounts, m.ccy, m.instrument, m.marketid, _norm(m.balance),
                             _norm(m.ttl_balance), day, _norm(amount), copies) for (day, amount), copies in found.items())
    got = rows_of_spark(explanations.missing_posting_candidates(Sides.one_folder(spark, root)))
    assert got == want and want, diff(got, want)


def test_repeated_account_rows_and_a_zero_target(spark):
    """A made-up client with two equal account rows: every movement counts twice in its balance."""
    mismatches = spark.createDataFrame([("K1", "1", 20, 12, "HKD"), ("K2", "1", 5, 0, "HKD"), ("K1", "1", 7, 0, "USD")],
                                       "clntcode string, accounts string, balance int, ttl_balance int, source_ccy string")
    mismatches = mismatches.selectExpr("clntcode", "accounts", "CAST(balance AS DECIMAL(28,8)) AS balance",
                                       "CAST(ttl_balance AS DECIMAL(28,8)) AS ttl_balance", "source_ccy")
    day = dt.date(2025, 1, 2)
    moved = spark.createDataFrame([("K1", "HKD", 4, day), ("K1", "HKD", 4, day), ("K1", "HKD", 16, day), ("K1", "HKD", 8, day), ("K2", "HKD", 5, day),
                                   ("K2", "USD", 5, day), ("K2", "HKD", None, day)], "clntcode string, ccy string, amount int, movedate date")
    moved = moved.selectExpr("clntcode", "ccy", "CAST(amount AS DECIMAL(28,8)) AS amount", "movedate")
    accounts = spark.createDataFrame([("K1", "1"), ("K1", "1"), ("K1", None), ("K2", "1")], "accountcode string, defaulttradingacc string")
    got = explanations._explaining_movements(mismatches, moved, accounts, {"clntcode": "clntcode", "source_ccy": "ccy"}).collect()
    assert sorted((r.clntcode, r.source_ccy, int(r.amount), r.copies) for r in got) == [("K1", "HKD", 4, 2), ("K1", "HKD", 16, 1), ("K2", "HKD", 5, 1)]


def test_break_values_use_the_price_of_the_day(spark, root):
    versions = history.instrument_versions(ParquetCatalog(spark, root)).select("logkey", "logaction", "logdatetime", "price", "tradingccy").cache()
    now = {}
    for r in sorted(versions.collect(), key=lambda r: (r.logdatetime, r.logaction)):
        if r.logdatetime < dt.datetime(2026, 1, 1):
            now[r.logkey] = r.price, r.tradingccy
    want = Counter()
    for r in jobs.reconcile_positions_ledger(spark, root).where("status <> 'matched'").collect():
        source, target = r.balance and abs(r.balance), r.ttl_balance and abs(r.ttl_balance)
        key = r.clntcode, r.accounts, r.marketid, r.instrument
        if r.status == "source_only":
            target = 0
        if r.status == "target_only":
            source, key = 0, (r.ttl_clientid, str(r.ttl_accountseq), r.ttl_marketid, r.ttl_instrument)
        gap = None if source is None or target is None else abs(source - target)
        price, ccy = now.get(key[3], (None, None))
        want[*key, r.status, _norm(gap), _norm(price), ccy, None if gap is None or price is None else round(float(gap) * float(price), 9)] += 1
    got = rows_of_spark(explanations.position_break_value(Sides.one_folder(spark, root)))
    assert got == want, diff(got, want)
    # Versions that carry two columns are those that carry all.
    narrow = history.instrument_versions(ParquetCatalog(spark, root), carry=("price", "tradingccy"))
    assert rows_of_spark(narrow.select(versions.columns)) == rows_of_spark(versions)
    latest = latest_versions(versions, moment(dt.datetime(2025, 12, 31, 23, 59, 59, 999999)))
    assert {r.logkey: (r.price, r.tradingccy) for r in latest.collect()} == now
    versions.unpersist()
