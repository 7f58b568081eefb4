"""Reconciliation reports, the daily run of all six reconciliations, and summaries over it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.reconcile import MATCHED, MISMATCH, SOURCE_ONLY, TARGET_ONLY
from ledgerlens.plans import run_series
from ledgerlens.plans.reconciliation import (
    BALANCE_LABELS,
    BALANCE_TYPES,
    DEFAULT_DATES,
    RunDates,
    cash_result,
    position_result,
    reconcile_cash,
    reconcile_positions,
    source_account_map,
)
from ledgerlens.schemas import CASH_REPORT_HEADER, POSITION_REPORT_HEADER
from ledgerlens.session import joins_in_place
from ledgerlens.sources import sinks
from ledgerlens.sources.catalog import Sides

DOMAINS = {"Cash": cash_result, "Instrument": position_result}
RECONCILERS = {"Cash": reconcile_cash, "Instrument": reconcile_positions}
SECTION_ORDER = {MISMATCH: 1, SOURCE_ONLY: 2, TARGET_ONLY: 3, MATCHED: 4}

DAILY_COLUMNS = (
    "domain", "balancetype", "clntcode", "accounts", "ccy", "instrument", "marketid", "balance",
    "ttl_clientid", "ttl_accountseq", "ttl_balance", "status", "reason",
)

MERGED_COLUMNS = (
    "domain", "balancetype", "clntcode", "accounts", "ccy", "instrument", "marketid", "balance", "ttl_clientid",
    "ttl_accountseq", "ttl_currencyid", "ttl_instrument", "ttl_marketid", "ttl_balance", "status", "reason",
)


def section_rank() -> F.Column:
    """Report section of a status: mismatches, source only, target only, matched."""
    rank = None
    for status, n in SECTION_ORDER.items():
        rank = F.when(F.col("status") == status, F.lit(n)) if rank is None else rank.when(F.col("status") == status, F.lit(n))
    return rank.cast("int")


def cash_report(sides: Sides, balance_type: str = "L", dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Cash report rows for one balance type with their section rank."""
    r = cash_result(sides, balance_type, dates)
    return r.select(
        "clntcode", "accounts", "ccy", "balance", "ttl_clientid", "ttl_accountseq", "ttl_currencyid",
        F.col("ttl_balance").alias("ttl_ledgerbal"), "reason", section_rank().alias("section_rank"),
    )


def position_report(sides: Sides, balance_type: str = "L", dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Position report rows for one balance type with their section rank; target-only amounts always shown."""
    r = position_result(sides, balance_type, dates)
    return r.select(
        "clntcode", "accounts", "instrument", "marketid", "balance",
        F.col("ttl_clientid").alias("ttl_clntcode"), F.col("ttl_accountseq").alias("ttl_accounts"),
        "ttl_instrument", "ttl_marketid", "ttl_balance", "reason", section_rank().alias("section_rank"),
    )


def report_path(out_root: str, domain: str, balance_type: str, as_at: dt.date) -> str:
    """``<out>/<domain>_<label>/<as-at date>``, e.g. ``Cash_Ledger/2025-12-31``."""
    return f"{out_root.rstrip('/')}/{domain}_{BALANCE_LABELS[balance_type]}/{as_at.isoformat()}"


def export_cash_report(sides: Sides, out_root: str, balance_type: str = "L", dates: RunDates = DEFAULT_DATES) -> str:
    """Write the headed cash report in section order; a rerun replaces the earlier output."""
    path = report_path(out_root, "Cash", balance_type, dates.as_at)
    sinks.write_report(cash_report(sides, balance_type, dates), path, CASH_REPORT_HEADER, ["section_rank"])
    return path


def export_position_report(sides: Sides, out_root: str, balance_type: str = "L", dates: RunDates = DEFAULT_DATES) -> str:
    path = report_path(out_root, "Instrument", balance_type, dates.as_at)
    sinks.write_report(position_report(sides, balance_type, dates), path, POSITION_REPORT_HEADER, ["section_rank"])
    return path


def daily_rows(sides: Sides, domain: str, balance_types, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Reconciliations of one domain in the layout of the daily table, all given balance types in one plan.

    Cash rows carry ccy, position rows instrument and market.
    """
    r = RECONCILERS[domain](sides, balance_types, dates).withColumn("domain", F.lit(domain))
    missing = [c for c in ("ccy", "instrument", "marketid") if c not in r.columns]
    return r.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]).select(*DAILY_COLUMNS)


def daily_part(sides: Sides, domain: str, balance_type: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """One reconciliation in the layout of the daily table."""
    return daily_rows(sides, domain, [balance_type], dates)


def daily_reconciliation(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """All six reconciliations of one as-at date in one table, tagged by domain and balance type.

    Each domain is one plan over all three balance types, so every input
    table is scanned once per domain rather than once per reconciliation.
    """
    cash, positions = (daily_rows(sides, d, BALANCE_TYPES, dates) for d in DOMAINS)
    return cash.unionByName(positions)


def merged_reconciliation(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """The daily reconciliations without false breaks: one source balance per client, account and currency or instrument.

    Equal account numbers of a client count once, and currencies and
    instruments are cleaned before they are summed.
    """
    cash = reconcile_cash(sides, BALANCE_TYPES, dates, dedupe_accounts=True, alias_before_sum=True)
    positions = reconcile_positions(sides, BALANCE_TYPES, dates, dedupe_accounts=True, trim_before_sum=True)
    return _both_domains(cash, positions).select(*MERGED_COLUMNS)


def _both_domains(cash: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows of both domains in one table; each keeps the key columns of its target side too."""
    none = F.lit(None).cast("string")
    cash = cash.withColumns({"domain": F.lit("Cash")} | dict.fromkeys(("instrument", "marketid", "ttl_instrument", "ttl_marketid"), none))
    positions = positions.withColumns({"domain": F.lit("Instrument"), "ccy": none, "ttl_currencyid": none})
    columns = [*[c for c in ("asatdate",) if c in cash.columns], *MERGED_COLUMNS]
    return cash.select(*columns).unionByName(positions.select(*columns))


def target_dates(sides: Sides) -> list[dt.date]:
    """The as-at dates for which the target's daily tables hold balances, one per run."""
    daily = [sides.target.read(t).select("asatdate") for t in ("cash_accounts_daily", "position_accounts_daily")]
    return sorted(r.asatdate for r in daily[0].union(daily[1]).where("asatdate IS NOT NULL").distinct().collect())


def store_runs(sides: Sides, out_path: str, run_dates: Sequence[dt.date] | None = None, dates: RunDates = DEFAULT_DATES) -> None:
    """Reconcile several as-at dates, by default all ``target_dates``, in one plan and store every row under its date.

    The dates must be among ``target_dates``: each then has rows, so all that was
    stored for it is replaced, and other dates stay as they are.
    """
    run_dates = target_dates(sides) if run_dates is None else run_dates
    if not run_dates:
        raise ValueError("the target has no daily balances to reconcile")
    if dates.cutoff is None:
        raise ValueError("ledger reconciliation needs the order cut-off")
    accounts = run_series.client_accounts(source_account_map(sides)).persist()
    try:
        cash, positions = (
            f(sides, accounts, run_dates, dates.cutoff) for f in (run_series.cash_on_dates, run_series.positions_on_dates)
        )
        with joins_in_place(accounts.sparkSession):
            sinks.replace_partitions(_both_domains(cash, positions), out_path, ["asatdate"])
    finally:
        accounts.unpersist()


def break_aging(runs: DataFrame) -> DataFrame:
    """How long each balance has failed to reconcile: one row per unbroken series of run dates in ``runs``.

    ``runs`` is the table of ``store_runs``; its dates are the run dates.  A run
    without the break ends the series, and a break that returns starts a new one.
    """
    days = F.array(*[F.lit(r.asatdate) for r in runs.select("asatdate").distinct().orderBy("asatdate").collect()])
    only_target = F.col("status") == TARGET_ONLY
    target_side = {"clntcode": "ttl_clientid", "accounts": "ttl_accountseq", "ccy": "ttl_currencyid", "instrument": "ttl_instrument",
                   "marketid": "ttl_marketid"}
    key = ["domain", "balancetype", *target_side]
    breaks = runs.where(F.col("status") != MATCHED).select(
        "domain", "balancetype",
        *[F.when(only_target, F.col(t).cast("string")).otherwise(F.col(c)).alias(c) for c, t in target_side.items()],
        F.array_position(days, F.col("asatdate")).cast("int").alias("_run"),
    ).repartition(*key).distinct()  # every later step works on the rows of one key
    # Within a series the run's number and the row's number grow alike.
    series = F.col("_run") - F.row_number().over(Window.partitionBy(*key).orderBy("_run"))
    return breaks.withColumn("_series", series).groupBy(*key, "_series").agg(
        F.min("_run").alias("_first"), F.max("_run").alias("_last"), F.count(F.lit(1)).cast("int").alias("dates")
    ).select(
        *key, F.element_at(days, F.col("_first")).alias("first_asat"), F.element_at(days, F.col("_last")).alias("last_asat"), "dates",
        (F.col("_last") == F.size(days)).alias("open"),
    )


def run_daily_reconciliation(sides: Sides, out_path: str, dates: RunDates = DEFAULT_DATES) -> None:
    """Store the daily run partitioned by as-at date, domain and balance type.

    Only this date's partitions are replaced, and the job commit publishes
    them together, so a run stopped part-way and restarted leaves exactly
    the rows of one clean run.
    """
    owned = {"asat_date": str(dates.as_at)}
    sinks.replace_owned(daily_reconciliation(sides, dates), out_path, owned, ["domain", "balancetype"])


def _gap() -> F.Column:
    both = F.col("balance").isNotNull() & F.col("ttl_balance").isNotNull()
    return F.when(both, F.abs(F.abs(F.col("balance")) - F.abs(F.col("ttl_balance"))))


def reconciliation_summary(daily: DataFrame) -> DataFrame:
    """Rows and absolute totals per domain, balance type, status and reason."""
    zero = F.lit(0).cast("decimal(38,8)")
    return daily.groupBy("domain", "balancetype", "status", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.abs("balance")), zero).cast("decimal(38,8)").alias("source_total"),
        F.coalesce(F.sum(F.abs("ttl_balance")), zero).cast("decimal(38,8)").alias("target_total"),
        F.coalesce(F.sum(_gap()), zero).cast("decimal(38,8)").alias("gap_total"),
    )


def break_amount_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of absolute mismatch gaps per domain and balance type."""
    gaps = daily.where((F.col("status") == MISMATCH) & _gap().isNotNull()).select(
        "domain", "balancetype", _gap().cast("double").alias("gap")
    )
    q = F.percentile_approx("gap", [0.25, 0.5, 0.75, 0.99], accuracy)
    return gaps.groupBy("domain", "balancetype").agg(q.alias("_q")).select(
        "domain", "balancetype",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))],
    )


def client_break_history(daily: DataFrame) -> DataFrame:
    """Per client, domain and balance type: mismatches, unexplained ones, source-only rows and total gap."""
    mismatch = F.col("status") == MISMATCH
    return daily.where(F.col("clntcode").isNotNull()).groupBy("clntcode", "domain", "balancetype").agg(
        F.count_if(mismatch).alias("mismatches"),
        F.count_if(mismatch & F.col("reason").isNull()).alias("unexplained"),
        F.count_if(F.col("status") == SOURCE_ONLY).alias("source_only"),
        F.coalesce(F.sum(F.when(mismatch, _gap())), F.lit(0)).cast("decimal(38,8)").alias("gap"),
    )
