"""Reconciliation rules on small hand-built tables, and the substring join against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.contains_join import contains_totals
from ledgerlens.operators.reconcile import ReconcileSpec, reconcile
from ledgerlens.plans import balances
from ledgerlens.plans.reconciliation import RunDates, reconcile_cash
from ledgerlens.schemas import (
    CASH_ACCOUNTS, CASH_ISSUES, CASH_MOVEMENTS, CLIENT_ACCOUNT_TYPES, CLIENT_REGISTER, CLIENT_SETTLEMENT,
    QUEUED_ORDERS,
)
from ledgerlens.sources.catalog import Catalog, Sides

D = Decimal


class MemoryCatalog(Catalog):
    """Tables held as DataFrames, for tests."""

    def __init__(self, spark, tables):
        self.spark = spark
        self.tables = tables

    def read(self, name, schema=None):
        return self.tables[name]


def _src(spark):
    return spark.createDataFrame(
        [("A", "1", D("10")), ("B", "1", D("-5")), ("C", "1", D("7")), ("E", None, D("1")), ("F", "2", D("3"))],
        "clntcode string, accounts string, balance decimal(28,8)",
    )


def _tgt(spark):
    return spark.createDataFrame(
        [("A", "1", D("-10.000")), ("B", "1", D("4")), ("B", "1", D("6")), ("C", "1", None),
         ("F", "2", D("9")), ("F", "2", D("3")), ("G", "1", D("0")), ("G", "1", D("0"))],
        "clientid string, acct string, amount decimal(28,8)",
    )


def test_four_classes_and_repeats(spark):
    spec = ReconcileSpec(keys=[("clntcode", "clientid"), ("accounts", "acct")], amount="balance",
                         measure="amount", account="accounts")
    out = reconcile(_src(spark), _tgt(spark), spec)
    rows = [(r.clntcode, r.ttl_clientid, r.ttl_balance, r.status, r.reason) for r in out.collect()]
    by_source = {r[0]: r for r in rows if r[0] is not None}
    assert by_source["A"][3:] == ("matched", "Match")          # sign and scale ignored
    assert by_source["B"][2:] == (D("4"), "mismatch", None)      # least of the repeated rows
    assert by_source["C"][3] == "mismatch"                       # null measure
    assert by_source["E"][3:] == ("mismatch", "Abnormal account")
    assert by_source["F"][2:] == (D("3"), "matched", "Match")
    target_only = [r for r in rows if r[0] is None]
    assert sorted(target_only) == [(None, "G", D("0"), "target_only", None)] * 2
    assert len(rows) == 5 + 2


def test_flipping_signs_keeps_status(spark):
    spec = ReconcileSpec(keys=[("clntcode", "clientid"), ("accounts", "acct")], amount="balance",
                         measure="amount", account="accounts")
    a = reconcile(_src(spark), _tgt(spark), spec)
    b = reconcile(_src(spark).withColumn("balance", -F.col("balance")), _tgt(spark), spec)
    assert sorted((r.clntcode or "", r.status) for r in a.collect()) == sorted(
        (r.clntcode or "", r.status) for r in b.collect()
    )


def _brute_contains(rows, codes):
    out = {}
    for code in codes:
        hits = [amt for text, amt in rows if text is not None and code in text]
        if hits:
            out[code] = sum(hits)
    return out


def test_contains_totals_equals_brute_force(spark):
    rng = random.Random(7)
    codes = sorted({"".join(rng.choice("12K") for _ in range(rng.randint(1, 4))) for _ in range(40)})
    rows = [("".join(rng.choice("12K") for _ in range(rng.randint(0, 8))), D(rng.randint(1, 50))) for _ in range(300)]
    rows += [("1212", D(1)), (None, D(5))]
    df = spark.createDataFrame(rows, "sub string, amt decimal(28,8)")
    got = contains_totals(df, "sub", ["amt"], spark.createDataFrame([(c,) for c in codes], "code string"), "code")
    assert {r.code: r.amt for r in got.collect()} == _brute_contains(rows, codes)


def _cash_sides(spark, movements, types, settlement, accounts, orders=(), issues=()):
    register = sorted({t[0].strip() for t in types})
    tables = {
        "cash_movements": spark.createDataFrame(movements, CASH_MOVEMENTS),
        "client_register": spark.createDataFrame([(c, "n", "A", dt.date(2020, 1, 1)) for c in register], CLIENT_REGISTER),
        "client_account_types": spark.createDataFrame(types, CLIENT_ACCOUNT_TYPES),
        "client_settlement": spark.createDataFrame(settlement, CLIENT_SETTLEMENT),
        "cash_accounts": spark.createDataFrame(accounts, CASH_ACCOUNTS),
        "queued_orders": spark.createDataFrame(list(orders), QUEUED_ORDERS),
        "cash_issues": spark.createDataFrame(list(issues), CASH_ISSUES),
    }
    cat = MemoryCatalog(spark, tables)
    return Sides(cat, cat)


def _mv(client, ccy, amount, btype="L", when=dt.date(2025, 6, 1), nature="client"):
    return (client, "CASH", "HK", ccy, btype, None if amount is None else D(amount), when, nature)


def _acct(client, seq, ccy, ledger, inflight=(0, 0, 0, 0, 0, 0)):
    return (client, seq, ccy, None if ledger is None else D(ledger), D(0), D(0), *[D(x) for x in inflight],
            dt.datetime(2025, 12, 31))


def test_cash_ledger_rules(spark):
    sides = _cash_sides(
        spark,
        movements=[
            _mv(" C01", "HKD", "5"),             # prefix test before trim: kept as C01
            _mv("C02", "HKD", "5"),              # dropped
            _mv("K1", "RMB", "3"), _mv("K1", "CNY", "4"),   # aliased after summing: two CNY rows
            _mv("K2", "USD", "100"),
            _mv("K3", "USD", "50"),
            _mv("K4", "USD", "8"),
            _mv("K5", "USD", "9"),
            _mv("K5", "USD", "1", when=dt.date(2026, 1, 5)),    # after the as-at date
            _mv("K6", "USD", "2", nature="house"),
        ],
        types=[("C01", "CASH", "N", "N", "Yes"), ("K1", "CASH", "N", "N", "Yes"), ("K1", "CUST", "N", "N", "Yes"),
               ("K2", "MRGN", "N", "N", "Yes"), ("K3", "CASH", "N", "N", "Yes"), ("K4", "CASH", "N", "N", "Yes"),
               ("K5", "CASH", "N", "N", "Yes"), ("K6", "CASH", "N", "N", "yes")],
        settlement=[("K4", "CASH", "CHEQUE")],
        accounts=[
            _acct("C01  ", 1, "HKD", "5"),
            _acct("K1", 1, "CNY", "14"),
            _acct("K2", 2, "USD", "90", inflight=(4, -6, 0, 0, 0, 0)),      # gap 10 = in-flight
            _acct("K3", 1, "USD", "20"),                                    # explained by queued orders
            _acct("K4", 3, "USD", "1"),                                     # explained by a known issue
            _acct("K5", 1, "USD", "1"),
            _acct("Z9", 1, "USD", "0"),
        ],
        orders=[(dt.datetime(2025, 12, 22), "h", "o1", "K301", "X", " 30.5 ", None, "Success", dt.date(2025, 12, 22), "NEW"),
                (dt.datetime(2025, 12, 23), "h", "o2", "xK3", "X", "-19.5", None, "Pending", dt.date(2025, 12, 23), "NEW"),
                (dt.datetime(2025, 12, 23), "h", "o3", "K3", "X", "99", None, "Fail", dt.date(2025, 12, 23), "NEW"),
                (dt.datetime(2025, 12, 1), "h", "o4", "K3", "X", "99", None, "Success", dt.date(2025, 12, 1), "NEW")],
        issues=[("K4", "USD", D("-8"), "known break"), ("K4", "USD", D("8"), "other"), ("K4", "USD ", D("8"), "padded")],
    )
    out = reconcile_cash(sides, "L").collect()
    got = {(r.clntcode, r.accounts, r.ccy): (r.balance, r.status, r.reason) for r in out if r.clntcode}
    assert got[("C01", "1", "HKD")] == (D(5), "matched", "Match")
    # K1 has two map rows (CASH and CUST both give account 1), so each total is doubled.
    k1 = sorted((r.ccy, r.balance, r.status) for r in out if r.clntcode == "K1")
    assert k1 == [("CNY", D(6), "mismatch"), ("CNY", D(8), "mismatch")]
    assert got[("K2", "2", "USD")] == (D(100), "mismatch", "Timegap")
    assert got[("K3", "1", "USD")] == (D(50), "mismatch", "MQTimegap")
    assert got[("K4", "3", "USD")] == (D(8), "mismatch", "known break")
    assert got[("K5", "1", "USD")] == (D(9), "mismatch", None)
    assert not any(k[0] in ("C02", "K6") for k in got)
    target_only = [(r.ttl_clientid, r.status) for r in out if r.clntcode is None]
    assert target_only == [("Z9", "target_only")]


def test_ledger_needs_the_order_cutoff(spark):
    sides = _cash_sides(spark, [_mv("K1", "USD", "1")], [("K1", "CASH", "N", "N", "Yes")], [], [])
    with pytest.raises(ValueError):
        reconcile_cash(sides, "L", RunDates(cutoff=None))
    reconcile_cash(sides, "O", RunDates(cutoff=None))


def test_map_markets_is_exact(spark):
    closing = spark.createDataFrame(
        [("K1", "CASH", m, "HKD", "0001", "L", D(1)) for m in ("HK", "HK ", "hk", "OT", "NA", "XX")],
        "clntcode string, accttype string, market string, tradingccy string, instrument string, "
        "balancetype string, asat decimal(28,8)",
    )
    markets = spark.createDataFrame(
        [("HK", "HKEX", "MAIN"), ("hk", "HKEX", "GEM"), ("OT", "", "X"), ("NA", None, "X")],
        "market string, ttlmarketid string, ttlboardid string",
    )
    got = sorted((r.market, r.marketid, r.boardid) for r in balances.map_markets(closing, markets).collect())
    assert got == [("HK", "HKEX", "MAIN"), ("hk", "HKEX", "GEM")]
