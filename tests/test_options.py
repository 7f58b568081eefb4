"""Options of the reconciliations, issue lists from SQL, stored whole rows and single scans."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, runs
from ledgerlens.plans import balances, history, reconciliation
from ledgerlens.schemas import CASH_ISSUES
from ledgerlens.sources.catalog import ParquetCatalog

CLOSING = "clntcode string, accttype string, market string, ccy string, balancetype string, asat decimal(28,8)"
ACCOUNTS = "accountcode string, defaulttradingacc string"


def test_repeated_accounts_multiply_a_total_unless_deduped(spark):
    closing = spark.createDataFrame([("K1", "CASH", "HK", "RMB", "L", Decimal(5)), ("K1", "CASH", "HK", "CNY", "L", Decimal(2))], CLOSING)
    accounts = spark.createDataFrame([("K1", "1"), ("K1", "1"), ("K1", None), ("K1", None)], ACCOUNTS)

    def totals(**options):
        rows = balances.cash_source_totals_by_type(closing, accounts, ["L"], **options).collect()
        return sorted((r.accounts or "", r.ccy, int(r.balance)) for r in rows)

    assert totals() == [("", "CNY", 4), ("", "CNY", 10), ("1", "CNY", 4), ("1", "CNY", 10)]
    assert totals(dedupe_accounts=True) == [("", "CNY", 2), ("", "CNY", 5), ("1", "CNY", 2), ("1", "CNY", 5)]
    assert totals(dedupe_accounts=True, alias_before_sum=True) == [("", "CNY", 7), ("1", "CNY", 7)]


def test_instruments_can_be_trimmed_before_they_are_summed(spark):
    closing = spark.createDataFrame(
        [("K1", "CASH", "HK", "HKD", "0000005", "L", Decimal(5)), ("K1", "CASH", "HK", "HKD", "0000005 ", "L", Decimal(2))],
        CLOSING.replace("balancetype", "instrument string, balancetype"),
    )
    accounts = spark.createDataFrame([("K1", "1")], ACCOUNTS)
    markets = spark.createDataFrame([("HK", "HKEX", "MAIN")], "market string, ttlmarketid string, ttlboardid string")
    apart = balances.position_source_totals_by_type(closing, accounts, markets, ["L"])
    merged = balances.position_source_totals_by_type(closing, accounts, markets, ["L"], trim_before_sum=True)
    assert sorted(int(r.balance) for r in apart.collect()) == [2, 5]
    assert [(r.instrument, int(r.balance)) for r in merged.collect()] == [("0000005", 7)]


def test_merged_reconciliation_has_one_source_balance_per_key(spark, small):
    rows = jobs.reconcile_merged(spark, small).cache()
    key = ["domain", "balancetype", "clntcode", "accounts", "ccy", "instrument", "marketid"]
    source = rows.where("status <> 'target_only'")
    assert source.count() == source.select(key).distinct().count() > 0
    assert rows.where("status = 'target_only' AND (clntcode IS NOT NULL OR marketid IS NOT NULL)").isEmpty()
    daily = jobs.daily_reconciliation_run(spark, small)
    assert rows.where("status = 'target_only'").count() == daily.where("status = 'target_only'").count()
    rows.unpersist()


def test_issue_sql_changes_reasons_only(spark, small):
    got = jobs.reconcile_with_issue_sql(spark, small)
    key = ["clntcode", "accounts", "balance", "ttl_balance"]
    for domain, job in (("Cash", jobs.reconcile_cash_settled), ("Instrument", jobs.reconcile_positions_settled)):
        want = job(spark, small).where("status = 'mismatch'").select(key)
        mine = got.where(F.col("domain") == domain).select(key)
        assert want.exceptAll(mine).isEmpty() and mine.exceptAll(want).isEmpty()
    assert {r.reason for r in got.where("domain = 'Cash'").select("reason").distinct().collect()} <= {None, "Abnormal account"}


@pytest.mark.parametrize("sql", [None, "", "  \n"])
def test_without_sql_there_are_no_issues(spark, small, sql):
    assert reconciliation.issues_from_sql(spark, ParquetCatalog(spark, small), sql, CASH_ISSUES, ("cash_accounts",)).isEmpty()


def test_the_callers_own_views_survive_issue_sql(spark, small):
    spark.range(3).createOrReplaceTempView("cash_issues")
    try:
        jobs.sql_issue_source(spark, small)
        assert spark.table("cash_issues").columns == ["id"]
        assert "cash_accounts" not in [t.name for t in spark.catalog.listTables()]
    finally:
        spark.catalog.dropTempView("cash_issues")


def test_stored_history_leaves_no_scratch_and_gives_whole_current_rows(spark, small, tmp_path):
    root = spark.conf.get("spark.checkpoint.dir")
    before = {os.path.join(d, f) for d, _, files in os.walk(root) for f in files}
    versions, now, then = (str(tmp_path / n) for n in ("versions", "now", "then"))
    runs.store_history(ParquetCatalog(spark, small), "Instrument", versions, str(tmp_path / "rejects"))
    assert {os.path.join(d, f) for d, _, files in os.walk(root) for f in files} == before
    stored = spark.read.parquet(versions)
    runs.store_latest(stored, now)
    runs.store_latest(stored, then, dt.datetime(2025, 6, 30))
    for path, job in ((now, jobs.latest_instrument_versions), (then, jobs.instrument_as_of)):
        rows = spark.read.parquet(path)
        assert set(history.INSTRUMENT.columns) <= set(rows.columns)
        key = ["logkey", "logaction", "logdatetime"]
        assert sorted(map(tuple, rows.select(key).collect())) == sorted(map(tuple, job(spark, small).select(key).collect()))
        assert rows.exceptAll(stored).isEmpty()


def test_busiest_pairs_aggregate_the_log_once(spark, small):
    df = jobs.hot_instrument_changes(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
