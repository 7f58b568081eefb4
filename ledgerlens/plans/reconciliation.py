"""Cash and position reconciliation jobs for one as-at date and balance type.

Balance types: ``L`` ledger, ``O`` settled, ``D`` hold.  Ledger mismatches
are explained by in-flight amounts, queued orders and known issues, in that
order; settled mismatches by known issues only; hold mismatches are not
explained.  Each job is one lazy plan: scans, dimension joins, aggregates,
the reconcile join and the evidence joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.reconcile import MISMATCH, ReconcileSpec, reconcile
from ledgerlens.plans import balances, reasons, targets
from ledgerlens.schemas import CASH_ISSUES, DEC, POSITION_ISSUES
from ledgerlens.sources.catalog import Catalog, Sides

BALANCE_TYPES = ("L", "O", "D")
BALANCE_LABELS = {"L": "Ledger", "O": "Settled", "D": "Hold Dr"}

CASH_COLUMNS = (
    "clntcode", "accounts", "ccy", "balance", "ttl_clientid", "ttl_accountseq", "ttl_currencyid",
    "ttl_balance", "status", "reason",
)
POSITION_COLUMNS = (
    "clntcode", "accounts", "instrument", "marketid", "balance", "ttl_clientid", "ttl_accountseq",
    "ttl_instrument", "ttl_marketid", "ttl_balance", "status", "reason",
)


@dataclass(frozen=True)
class RunDates:
    """Dates of a reconciliation run: the as-at date of balances and the order cut-off."""

    as_at: dt.date = dt.date(2025, 12, 31)
    cutoff: dt.datetime | None = dt.datetime(2025, 12, 20)


DEFAULT_DATES = RunDates()


def _check(balance_type: str, dates: RunDates) -> None:
    if balance_type not in BALANCE_TYPES:
        raise ValueError(f"balance type must be one of {BALANCE_TYPES}, got {balance_type!r}")
    if balance_type == "L" and dates.cutoff is None:
        raise ValueError("ledger reconciliation needs the order cut-off")


def issues_from_sql(spark: SparkSession, target: Catalog, sql: str | None, schema, tables: tuple[str, ...]) -> DataFrame:
    """Known issues listed by the caller's SQL over the target tables, bound to ``schema``; none for a null or blank text.

    The tables are views only while the text is resolved; the caller's own
    views of these names are put back.
    """
    if not (sql or "").strip():
        return spark.createDataFrame([], schema)
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name in tables:
            target.read(name).createOrReplaceTempView(name)
        return spark.sql(sql).to(schema)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view in own.items():
            view.createOrReplaceTempView(name)


def source_account_map(sides: Sides) -> DataFrame:
    s = sides.source
    return balances.account_map(s.read("client_register"), s.read("client_account_types"), s.read("client_settlement"))


def cash_source_totals(sides: Sides, balance_type: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    closing = balances.cash_closing_as_at(sides.source.read("cash_movements"), dates.as_at)
    return balances.cash_source_totals(closing, source_account_map(sides), balance_type)


def position_source_totals(sides: Sides, balance_type: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    closing = balances.position_closing_as_at(sides.source.read("position_movements"), dates.as_at)
    return balances.position_source_totals(
        closing, source_account_map(sides), sides.source.read("market_map"), balance_type
    )


def _types(balance_types) -> list[str]:
    return [balance_types] if isinstance(balance_types, str) else list(balance_types)


def explanation(types: Sequence[str]) -> Column | None:
    """Reason of a mismatch by balance type: L the ledger cascade, O the known issue, D none."""
    reason = None
    if "L" in types:
        reason = F.when(F.col("balancetype") == "L", reasons.ledger_explanation())
    if "O" in types:
        settled = F.col("remark")
        reason = F.when(F.col("balancetype") == "O", settled) if reason is None else reason.when(
            F.col("balancetype") == "O", settled
        )
    return reason


def _finish(out: DataFrame) -> DataFrame:
    """Target-only rows take their balance type from the target side."""
    return out.withColumn("balancetype", F.coalesce("balancetype", "ttl_balancetype")).drop("ttl_balancetype")


def reconcile_cash(
    sides: Sides, balance_types, dates: RunDates = DEFAULT_DATES, issues: DataFrame | None = None,
    dedupe_accounts: bool = False, alias_before_sum: bool = False, explain: bool = True,
) -> DataFrame:
    """Cash reconciliation of one or several balance types in one plan, every evidence column kept.

    Movements and target rows are each read once whatever the number of
    types: the types are part of the join key, and the target measures are
    stacked.  See ``CASH_COLUMNS`` for the report set.  Without ``explain``,
    mismatches get no reason.
    """
    types = _types(balance_types)
    for bt in types:
        _check(bt, dates)
    closing = balances.cash_closing_as_at(sides.source.read("cash_movements"), dates.as_at)
    source = balances.cash_source_totals_by_type(
        closing, source_account_map(sides), types, dedupe_accounts, alias_before_sum
    )
    target = targets.cash_target_by_type(sides.target.read("cash_accounts"), types)
    evidence = []
    if explain and "L" in types:
        codes = source_account_map(sides).select(F.col("accountcode").alias("clntcode"))
        totals = reasons.cash_queue_totals(sides.target.read("queued_orders"), codes, dates.cutoff)
        evidence += [
            reasons.inflight_evidence("ttl_", targets.CASH_INFLIGHT),
            reasons.queue_evidence(totals, ["clntcode"]),
        ]
    if explain and ("L" in types or "O" in types):
        issue_rows = issues if issues is not None else sides.target.read("cash_issues")
        remarks = reasons.issue_remarks(issue_rows, ["clientid", "ccy"])
        evidence.append(
            reasons.issue_evidence(remarks, [("clntcode", "clientid"), ("ccy", "ccy")], F.abs(F.col("balance")))
        )
    spec = ReconcileSpec(
        keys=[("balancetype", "balancetype"), ("clntcode", "clientid"), ("accounts", "_acct"),
              ("ccy", "currencyid")],
        amount="balance",
        measure="_measure",
        account="accounts",
        drop_target=["_acct", "_measure"],
        evidence=evidence,
        explain=explanation(types) if explain else None,
    )
    return _finish(reconcile(source, target, spec))


def reconcile_positions(
    sides: Sides, balance_types, dates: RunDates = DEFAULT_DATES, issues: DataFrame | None = None,
    dedupe_accounts: bool = False, trim_before_sum: bool = False, explain: bool = True,
) -> DataFrame:
    """Position reconciliation of one or several balance types in one plan (see ``POSITION_COLUMNS``)."""
    types = _types(balance_types)
    for bt in types:
        _check(bt, dates)
    closing = balances.position_closing_as_at(sides.source.read("position_movements"), dates.as_at)
    source = balances.position_source_totals_by_type(
        closing, source_account_map(sides), sides.source.read("market_map"), types, dedupe_accounts, trim_before_sum
    )
    target = targets.position_target_by_type(sides.target.read("position_accounts"), types)
    evidence = []
    if explain and "L" in types:
        codes = source_account_map(sides).select(F.col("accountcode").alias("clntcode"))
        totals = reasons.position_queue_totals(sides.target.read("queued_orders"), codes, dates.cutoff)
        evidence += [
            reasons.inflight_evidence("ttl_", targets.POSITION_INFLIGHT),
            reasons.queue_evidence(totals, ["clntcode", "instrument"]),
        ]
    if explain and ("L" in types or "O" in types):
        issue_rows = issues if issues is not None else sides.target.read("position_issues")
        remarks = reasons.issue_remarks(issue_rows, ["clientid", "ttlmarketid", "instrument"])
        evidence.append(reasons.issue_evidence(
            remarks,
            [("clntcode", "clientid"), ("marketid", "ttlmarketid"), ("instrument", "instrument")],
            F.col("balance"),
        ))
    spec = ReconcileSpec(
        keys=[("balancetype", "balancetype"), ("clntcode", "clientid"), ("accounts", "_acct"),
              ("marketid", "marketid"), ("instrument", "instrumentid")],
        amount="balance",
        measure="_measure",
        account="accounts",
        drop_target=["_acct", "_measure"],
        evidence=evidence,
        explain=explanation(types) if explain else None,
    )
    out = _finish(reconcile(source, target, spec))
    return out.withColumnRenamed("ttl_tradingaccseq", "ttl_accountseq").withColumnRenamed(
        "ttl_instrumentid", "ttl_instrument"
    )


def cash_result(sides: Sides, balance_type: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    return reconcile_cash(sides, balance_type, dates).select(*CASH_COLUMNS)


def position_result(sides: Sides, balance_type: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    return reconcile_positions(sides, balance_type, dates).select(*POSITION_COLUMNS)


# Evidence views over the ledger reconciliations.


def inflight_gap_check(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Joined cash ledger rows with their in-flight total and whether it explains the gap."""
    r = reconcile_cash(sides, "L", dates)
    return r.where(F.col("ttl_clientid").isNotNull() & F.col("clntcode").isNotNull()).select(
        "clntcode", "accounts", "ccy", "balance", "ttl_balance", "inflight", "timegap"
    )


def position_inflight_gap_check(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    r = reconcile_positions(sides, "L", dates)
    return r.where(F.col("ttl_clientid").isNotNull() & F.col("clntcode").isNotNull()).select(
        "clntcode", "accounts", "marketid", "instrument", "balance", "ttl_balance", "inflight", "timegap"
    )


def cash_queue_gap(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Mismatched cash ledger rows with the queued cash delta of the client's sub-accounts."""
    r = reconcile_cash(sides, "L", dates)
    return r.where(F.col("status") == MISMATCH).select("clntcode", "accounts", "ccy", "balance", "qsum", "mqtimegap")


def position_queue_gap(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    r = reconcile_positions(sides, "L", dates)
    return r.where(F.col("status") == MISMATCH).select(
        "clntcode", "accounts", "marketid", "instrument", "balance", "qsum", "mqtimegap"
    )


def cash_known_issue(sides: Sides, dates: RunDates = DEFAULT_DATES, issues: DataFrame | None = None) -> DataFrame:
    """Mismatched cash ledger rows with the remark of a matching known issue (or null)."""
    r = reconcile_cash(sides, "L", dates, issues)
    return r.where(F.col("status") == MISMATCH).select("clntcode", "accounts", "ccy", "balance", "remark")


def position_known_issue(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    r = reconcile_positions(sides, "L", dates)
    return r.where(F.col("status") == MISMATCH).select(
        "clntcode", "accounts", "marketid", "instrument", "balance", "remark"
    )


def source_only_balances(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Ledger cash source groups with an account but no target row."""
    source = cash_source_totals(sides, "L", dates).where(F.col("accounts").isNotNull())
    target = targets.cash_target(sides.target.read("cash_accounts"), "ledgerbal")
    cond = [
        source["clntcode"] == target["clientid"],
        source["accounts"] == target["_acct"],
        source["ccy"] == target["currencyid"],
    ]
    return source.join(target, cond, "left_anti")


def target_only_accounts(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Trimmed target cash rows with no ledger source group of the same key; repeats kept."""
    from ledgerlens.functions.text import trim_strings

    source = cash_source_totals(sides, "L", dates)
    target = trim_strings(sides.target.read("cash_accounts")).select(
        "clientid", "accountseq", "currencyid", "ledgerbal", "csettled", "cmanualhold"
    )
    cond = [
        target["clientid"] == source["clntcode"],
        target["accountseq"].cast("string") == source["accounts"],
        target["currencyid"] == source["ccy"],
    ]
    return target.join(source, cond, "left_anti")


def sql_issue_source(
    spark: SparkSession,
    sides: Sides,
    sql: str = "SELECT clientid, ccy, issueamt, rem FROM cash_issues",
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Known cash issues from the caller's SQL over the target tables, applied to the ledger mismatches.

    The SQL sees ``cash_accounts`` and ``cash_issues`` as views and must return
    (clientid, ccy, issueamt, rem); the result is bound to that schema.
    """
    issues = issues_from_sql(spark, sides.target, sql, CASH_ISSUES, ("cash_accounts", "cash_issues"))
    return cash_known_issue(sides, dates, issues)


def explained_by_sql(
    spark: SparkSession, sides: Sides, cash_sql: str | None, position_sql: str | None, balance_type: str = "O",
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Mismatches of both domains, explained by issues that the caller lists with one SQL text per domain.

    The cash text sees ``cash_accounts`` and must return (clientid, ccy,
    issueamt, rem); the position text sees ``position_accounts`` and must return
    (clientid, ttlmarketid, instrument, issueamt, rem).  A null or blank text
    lists no issue: the rows stay, without a remark.
    """
    cash = issues_from_sql(spark, sides.target, cash_sql, CASH_ISSUES, ("cash_accounts",))
    positions = issues_from_sql(spark, sides.target, position_sql, POSITION_ISSUES, ("position_accounts",))
    none = F.lit(None).cast("string")
    parts = [
        reconcile_cash(sides, balance_type, dates, cash).withColumns(
            {"domain": F.lit("Cash"), "instrument": none, "marketid": none}),
        reconcile_positions(sides, balance_type, dates, positions).withColumns({"domain": F.lit("Instrument"), "ccy": none}),
    ]
    cash, positions = (p.where(F.col("status") == MISMATCH).select(
        "domain", "clntcode", "accounts", "ccy", "instrument", "marketid", "balance", "ttl_balance", "reason") for p in parts)
    return cash.unionByName(positions)
