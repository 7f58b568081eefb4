"""Reconciliation of many as-at dates in one plan that moves every table between tasks once.

A balance line is a client's account and currency, or account, market and
instrument.  All tables are distributed by client alone, so that running
totals, evidence and the comparison itself find their rows in the same task.
The balance types stay columns of one row, and a source line stays one row for
all dates between two of its movements, until the rows have been moved.  The
balances of one client thus share a task, which sorts them and can spill.

The joins stay in place only when run inside ``session.joins_in_place``; without
it the result is the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import alias_currency, trim_ascii, trim_strings
from ledgerlens.operators.reconcile import TARGET_ONLY, reason_of, status_of
from ledgerlens.plans import balances, reasons, targets
from ledgerlens.plans.reconciliation import BALANCE_TYPES, explanation
from ledgerlens.schemas import DEC
from ledgerlens.sources.catalog import Sides


@dataclass(frozen=True)
class Line:
    """What tells the balances of one client account apart, as the source and the target name it."""

    source: tuple[str, ...]
    target: tuple[str, ...]
    account: str
    measures: dict[str, str]
    inflight: tuple[str, ...]
    issue: tuple[str, ...]


CASH = Line(("ccy",), ("currencyid",), "accountseq", targets.CASH_MEASURES, targets.CASH_INFLIGHT, ("ccy",))
POSITIONS = Line(("marketid", "instrument"), ("marketid", "instrumentid"), "tradingaccseq", targets.POSITION_MEASURES,
                 targets.POSITION_INFLIGHT, ("ttlmarketid", "instrument"))


def client_accounts(account_map: DataFrame) -> DataFrame:
    """Target accounts per client, with the number of map rows that give each: a client's total counts once per row."""
    return account_map.groupBy(F.col("accountcode").alias("clntcode"), F.col("defaulttradingacc").alias("accounts")).agg(
        F.count(F.lit(1)).cast("decimal(9,0)").alias("_times")
    )


def _source_lines(movements: DataFrame, line: Line, days: Column) -> DataFrame:
    """Closing balances per client and line, one column per type, with the ``_days`` on which they hold."""
    key = ["clntcode", *line.source]
    moved = balances.eligible_source_clients(movements.where(
        (F.col("accountnature") == "client") & (F.col("movedate") <= F.element_at(days, -1)) & F.col("balancetype").isin(*BALANCE_TYPES)
    ))
    amount = F.coalesce("amount", F.lit(0).cast(DEC))  # a line of only nulls closes at 0
    sums = moved.groupBy(*key, balances.first_from(days, F.col("movedate")).alias("_at")).agg(
        *[F.sum(F.when(F.col("balancetype") == t, amount)).alias(t) for t in BALANCE_TYPES]
    ).repartition("clntcode")
    so_far = Window.partitionBy(*key).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        *key, *[F.sum(t).over(so_far).cast(DEC).alias(t) for t in BALANCE_TYPES], balances.days_held(days, "_at", key).alias("_days")
    )


def _with_issues(lines: DataFrame, issues: DataFrame, line: Line) -> DataFrame:
    """Add the known issues of each line: remarks by absolute amount."""
    remarks = reasons.issue_remarks(issues.repartition("clientid"), ["clientid", *line.issue])
    listed = remarks.groupBy(F.col("clientid").alias("clntcode"), *[F.col(i).alias(c) for i, c in zip(line.issue, line.source)]).agg(
        F.map_from_entries(F.collect_list(F.struct("_issueabs", "remark"))).alias("_issues")
    )
    return lines.join(listed, ["clntcode", *line.source], "left")


def _target_rows(accounts: DataFrame, line: Line, run_dates: Sequence[dt.date]) -> DataFrame:
    """Trimmed target rows with their place among the repeats of a key and the measures a source line is compared with.

    The place is that of the ledger comparison, which also looks at the amounts
    in flight: least measure first, nulls last.
    """
    columns = ["asatdate", "clientid", line.account, *line.target, *line.measures.values(), *line.inflight]
    rows = trim_strings(accounts.where(F.col("asatdate").isin(list(run_dates))).select(*columns)).repartition("clientid")
    rows = rows.withColumn("_acct", targets.account_text(line.account))
    same_key = Window.partitionBy("asatdate", "clientid", "_acct", *line.target)
    ledger = F.col(line.measures["L"])
    return rows.select(
        F.col("asatdate").alias("ttl_asatdate"), F.col("clientid").alias("ttl_clientid"), "_acct",
        F.col(line.account).alias("ttl_accountseq"), *[F.col(t).alias(f"ttl_{s}") for s, t in zip(line.source, line.target)],
        F.row_number().over(same_key.orderBy(ledger.isNull(), ledger, *line.inflight)).alias("_repeat"),
        *[F.col(m).alias(f"_own_{t}") for t, m in line.measures.items()],
        *[F.min(m).over(same_key).alias(f"_least_{t}") for t, m in line.measures.items()],
        reasons.inflight_total(line.inflight).alias("inflight"),
    )


def _compared(lines: DataFrame, rows: DataFrame, line: Line, issue_amount: Column) -> DataFrame:
    """Every source line of each type with its target row, and every target row that no source line of the type has."""
    key = ["asatdate", "clntcode", "accounts", *line.source]
    same_key = Window.partitionBy(*key)
    lines = lines.select(
        "*", F.row_number().over(same_key.orderBy("_summed")).alias("_variant"),
        *[F.max(F.col(t).isNotNull()).over(same_key).alias(f"_any_{t}") for t in BALANCE_TYPES],
    )
    pairs = zip(key, ["ttl_asatdate", "ttl_clientid", "_acct", *[f"ttl_{c}" for c in line.source]])
    both = lines.join(rows, [lines[s] == rows[t] for s, t in pairs], "full")
    has_target = F.col("_repeat").isNotNull()
    once_per_line = F.coalesce(F.col("_repeat") == 1, F.lit(True))
    once_per_row = has_target & F.coalesce(F.col("_variant") == 1, F.lit(True))
    typed = []
    for t in BALANCE_TYPES:
        typed.append(F.struct(F.lit(t).alias("balancetype"), F.lit(False).alias("_alone"), F.col(t).alias("balance"),
                              F.col(f"_least_{t}").alias("ttl_balance"), (F.col(t).isNotNull() & once_per_line).alias("_kept")))
        typed.append(F.struct(F.lit(t).alias("balancetype"), F.lit(True).alias("_alone"), F.lit(None).cast(DEC).alias("balance"),
                              F.col(f"_own_{t}").alias("ttl_balance"),
                              (once_per_row & ~F.coalesce(f"_any_{t}", F.lit(False))).alias("_kept")))
    out = both.select("*", F.inline(F.array(*typed))).where("_kept")

    size = F.abs("balance")
    abnormal = F.col("accounts").isNull()
    out = out.withColumns({
        "status": F.when(F.col("_alone"), TARGET_ONLY).otherwise(status_of(abnormal, has_target, F.col("balance"), F.col("ttl_balance"))),
        "timegap": reasons.timegap_flag(F.col("balance"), F.col("ttl_balance"), F.col("inflight")),
        "mqtimegap": F.coalesce("qsum", F.lit(0)).cast(DEC) == size,
        "remark": F.element_at("_issues", issue_amount),
    })
    reason = F.when(~F.col("_alone"), reason_of(F.col("status"), abnormal, explanation(BALANCE_TYPES)))
    return out.select(
        F.coalesce("asatdate", "ttl_asatdate").alias("asatdate"), "balancetype",
        *[F.when(~F.col("_alone"), F.col(c)).alias(c) for c in key[1:]], "balance",
        "ttl_clientid", "ttl_accountseq", *[f"ttl_{c}" for c in line.source], "ttl_balance", "status", reason.alias("reason"),
    )


def _reconciled(
    lines: DataFrame, accounts: DataFrame, target: DataFrame, line: Line, run_dates: Sequence[dt.date], issue_amount: Column
) -> DataFrame:
    mapped = lines.join(accounts, "clntcode")
    dated = mapped.select(
        F.explode("_days").alias("asatdate"), "clntcode", "accounts", *line.source, "_summed", "qsum", "_issues",
        *[(F.col(t) * F.col("_times")).cast(DEC).alias(t) for t in BALANCE_TYPES],
    )
    return _compared(dated, _target_rows(target, line, run_dates), line, issue_amount)


def cash_on_dates(sides: Sides, accounts: DataFrame, run_dates: Sequence[dt.date], cutoff: dt.datetime) -> DataFrame:
    """Cash reconciliations of all balance types on each of ``run_dates``, with ``accounts`` from ``client_accounts``."""
    lines = _source_lines(sides.source.read("cash_movements"), CASH, balances.date_array(run_dates))
    lines = lines.withColumns({"_summed": F.col("ccy"), "ccy": alias_currency("ccy")})
    queued = reasons.cash_queue_totals(sides.target.read("queued_orders"), accounts.select("clntcode"), cutoff)
    lines = _with_issues(lines.join(queued, "clntcode", "left"), sides.target.read("cash_issues"), CASH)
    out = _reconciled(lines, accounts, sides.target.read("cash_accounts_daily"), CASH, run_dates, F.abs("balance"))
    return out.withColumnRenamed("ttl_ccy", "ttl_currencyid")


def positions_on_dates(sides: Sides, accounts: DataFrame, run_dates: Sequence[dt.date], cutoff: dt.datetime) -> DataFrame:
    """Position reconciliations of all balance types on each of ``run_dates``."""
    movements = balances.map_markets(sides.source.read("position_movements"), sides.source.read("market_map"))
    lines = _source_lines(movements, POSITIONS, balances.date_array(run_dates))
    lines = lines.withColumns({"_summed": F.col("instrument"), "instrument": trim_ascii("instrument")})
    queued = reasons.position_queue_totals(sides.target.read("queued_orders"), accounts.select("clntcode"), cutoff).repartition("clntcode")
    lines = _with_issues(lines.join(queued, ["clntcode", "instrument"], "left"), sides.target.read("position_issues"), POSITIONS)
    return _reconciled(lines, accounts, sides.target.read("position_accounts_daily"), POSITIONS, run_dates, F.col("balance"))
