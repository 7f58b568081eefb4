"""Control totals, holdings at several dates and cut-off gaps, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from ledgerlens import jobs
from ledgerlens.plans import history, holdings
from ledgerlens.sources.catalog import ParquetCatalog
from oracle import _norm, diff, rows_of_spark
from replay_reference import STAMPS, camel, replay_reference, trim
from test_explanations import AS_AT, BLANKS, CURRENCIES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_every_movement_has_one_outcome(spark, root):
    tables = ParquetCatalog(spark, root)
    clients = {r.accountcode for r in jobs.account_map(spark, root).collect()}
    markets = {r.market for r in tables.read("market_map").collect() if r.ttlmarketid}
    rows, amounts = Counter(), Counter()
    for domain, name in (("Cash", "cash_movements"), ("Instrument", "position_movements")):
        for r in tables.read(name).collect():
            if r.accountnature != "client":
                outcome = "not_client"
            elif r.movedate > AS_AT:
                outcome = "after_asat"
            elif r.clntcode is None:
                outcome = "no_code"
            elif r.clntcode[:1] in ("C", "c"):
                outcome = "excluded_code"
            elif r.clntcode.strip(BLANKS) not in clients:
                outcome = "no_account"
            elif domain == "Instrument" and r.market not in markets:
                outcome = "no_market"
            else:
                outcome = "reconciled"
            rows[domain, r.balancetype, outcome] += 1
            amounts[domain, r.balancetype, outcome] += r.amount or 0
    want = Counter((*k, n, _norm(amounts[k])) for k, n in rows.items())
    got = rows_of_spark(jobs.movement_control_totals(spark, root))
    assert got == want, diff(got, want)


def test_every_log_cell_has_one_outcome(spark, root):
    log = [r.asDict() for r in ParquetCatalog(spark, root).read("change_log").drop("timestamp").collect()]
    errors = {}
    for name, spec in history.REPLAYED_TABLES.items():
        _, rejects = replay_reference(log, name, spec.schema)
        errors.update({(name, key, action, when): error for _, action, key, when, error in rejects})
    want, seen = Counter(), set()
    for r in sorted(log, key=lambda r: r["seqno"]):
        spec, key, column = history.REPLAYED_TABLES.get(r["logtable"]), trim(r["tablekey1"]), camel(trim(r["logcolumn"]))
        place = (r["logtable"], key, r["logaction"], r["logdatetime"])
        if spec is None:
            outcome = "other_table"
        elif r["logaction"] not in ("INSERT", "UPDATE"):
            outcome = "other_action"
        elif not key:
            outcome = "no_key"
        elif column not in spec.columns or column in STAMPS:
            outcome = "unknown_column"
        elif r["aftervalue"] is None:
            outcome = "null_value"
        else:
            outcome = errors.get(place) or ("repeated" if (place, column) in seen else "applied")
            seen.add((place, column))
        want[r["logtable"], r["logcolumn"], outcome] += 1
    got = rows_of_spark(jobs.log_cell_outcomes(spark, root))
    assert got == Counter((*k, n) for k, n in want.items())


def test_holdings_at_month_ends(spark, root):
    tables, ends = ParquetCatalog(spark, root), holdings.month_ends(2023, 2025)
    assert len(ends) == 36 and ends[0] == dt.date(2023, 1, 31) and ends[13] == dt.date(2024, 2, 29) and ends[-1] == AS_AT
    moved = defaultdict(list)
    for r in tables.read("position_movements").where("accountnature = 'client' AND balancetype = 'L' AND amount IS NOT NULL").collect():
        moved[trim(r.clntcode), trim(r.instrument)].append((r.movedate, r.amount))
    versions = defaultdict(list)
    for r in history.instrument_versions(tables, carry=("price", "tradingccy")).collect():
        versions[r.logkey].append((r.logdatetime, r.logaction, r.price, r.tradingccy))
    want = defaultdict(lambda: [0, 0, 0.0])
    for (client, instrument), amounts in moved.items():
        for end in ends:
            quantity = sum(a for day, a in amounts if day <= end)
            if quantity:
                known = [v for v in versions[instrument] if v[0].date() <= end]
                price, ccy = max(known, key=lambda v: v[:2])[2:] if known else (None, None)
                total = want[end, client, ccy]
                total[0] += 1
                total[1] += price is None
                total[2] += 0.0 if price is None else float(quantity) * float(price)
    got = {(r.monthend, r.clntcode, r.tradingccy): (r.holdings, r.unpriced, r.value) for r in jobs.month_end_holdings_value(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, (held, unpriced, value) in want.items():
        assert got[key][:2] == (held, unpriced) and got[key][2] == pytest.approx(value, rel=1e-9, abs=1e-6)


def test_cutoff_gaps_equal_a_search_over_all_dates(spark, root):
    tables = ParquetCatalog(spark, root)
    markets = {r.market: r.ttlmarketid for r in tables.read("market_map").collect() if r.ttlmarketid}
    times = Counter((r.accountcode, r.defaulttradingacc) for r in jobs.account_map(spark, root).collect())
    summed = defaultdict(lambda: defaultdict(list))  # by shown key, then by currency or instrument as stored
    for domain, name in (("Cash", "cash_movements"), ("Instrument", "position_movements")):
        for r in tables.read(name).where("accountnature = 'client' AND clntcode IS NOT NULL").collect():
            if r.clntcode[:1] in ("C", "c") or domain == "Instrument" and r.market not in markets:
                continue
            stored = r.ccy if domain == "Cash" else r.instrument
            shown = CURRENCIES.get(stored, stored) if domain == "Cash" else trim(stored)
            market = None if domain == "Cash" else markets[r.market]
            summed[domain, r.balancetype, r.clntcode.strip(BLANKS), market, shown][stored].append((r.movedate, r.amount or 0))
    want = Counter()
    for m in jobs.daily_reconciliation_run(spark, root).where("status = 'mismatch' AND accounts IS NOT NULL").collect():
        if m.balance is None or m.ttl_balance is None:
            continue
        n = times[m.clntcode, m.accounts]
        for moves in summed[m.domain, m.balancetype, m.clntcode, m.marketid, m.ccy if m.domain == "Cash" else m.instrument].values():
            if not any(d <= AS_AT for d, _ in moves) or n * sum(a for d, a in moves if d <= AS_AT) != m.balance:
                continue
            agreeing = [day for day in {d for d, _ in moves} if abs(n * sum(a for d, a in moves if d <= day)) == abs(m.ttl_balance)]
            if agreeing:
                day = min(agreeing, key=lambda d: (abs((d - AS_AT).days), d))
                between = sum(min(day, AS_AT) < d <= max(day, AS_AT) for d, _ in moves)
                want[m.domain, m.balancetype, m.clntcode, m.accounts, m.ccy, m.instrument, m.marketid, _norm(m.balance), _norm(m.ttl_balance),
                     day, between] += 1
    got = rows_of_spark(jobs.cutoff_date_gaps(spark, root))
    assert got == want, diff(got, want)
