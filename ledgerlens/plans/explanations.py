"""What may lie behind a mismatch, and what it is worth.

A balance that fails to reconcile is often one movement away from agreeing: the
target never received it.  Position breaks are valued at the price that the
instrument had on the as-at date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import moment
from ledgerlens.operators.reconcile import MATCHED, MISMATCH, SOURCE_ONLY, TARGET_ONLY
from ledgerlens.operators.replay import latest_versions
from ledgerlens.plans import balances, history
from ledgerlens.plans.reconciliation import (
    BALANCE_TYPES, DEFAULT_DATES, RunDates, reconcile_cash, reconcile_positions, source_account_map,
)
from ledgerlens.schemas import DEC
from ledgerlens.sources.catalog import Catalog, Sides

MISMATCH_COLUMNS = ("domain", "balancetype", "clntcode", "accounts", "ccy", "instrument", "marketid", "balance", "ttl_balance")


def _account_rows(accounts: DataFrame) -> DataFrame:
    """How many equal account rows a client has: its balance counts every movement as often."""
    return accounts.groupBy(F.col("accountcode").alias("clntcode"), F.col("defaulttradingacc").alias("accounts")).agg(
        F.count(F.lit(1)).cast("decimal(9,0)").alias("_times"))


def _explaining_movements(mismatches: DataFrame, movements: DataFrame, accounts: DataFrame, summed_by: dict[str, str]) -> DataFrame:
    """Movements without which a mismatched balance would agree, counted per mismatch, date and amount.

    A movement adds its amount once per equal account row of its client.  The
    balance agrees without it if that share is the balance less or plus the
    target's: two amounts at most, so movements are found by equality.
    ``summed_by`` pairs the columns of a mismatch with those of the movements
    that its balance sums.
    """
    own = mismatches.columns
    shares = F.array_distinct(F.array(F.col("balance") - F.col("ttl_balance"), F.col("balance") + F.col("ttl_balance")))
    wanted = mismatches.join(_account_rows(accounts), ["clntcode", "accounts"]).select(*own, "_times", F.explode(shares).alias("_share"))
    amount = (F.col("_share") / F.col("_times")).try_cast(DEC)
    wanted = wanted.withColumn("_amount", amount).where(F.col("_amount") * F.col("_times") == F.col("_share"))
    moved = movements.select(*[F.col(m).alias(f"_m{i}") for i, m in enumerate(summed_by.values())], "movedate", "amount")
    same = [wanted[c] == moved[f"_m{i}"] for i, c in enumerate(summed_by)] + [wanted["_amount"] == moved["amount"]]
    return moved.join(wanted, same).groupBy(*own, "movedate", "amount").agg(F.count(F.lit(1)).alias("copies"))


def _agreeing_dates(
    mismatches: DataFrame, movements: DataFrame, accounts: DataFrame, summed_by: dict[str, str], as_at: dt.date
) -> DataFrame:
    """The date nearest to ``as_at`` whose closing balance is the target's, for each mismatch that has one.

    Movements are summed per day before running sums give each day's closing
    balance, so a busy balance has one row per day at most.
    """
    own, grain = mismatches.columns, list(summed_by.values())
    daily = movements.groupBy(*grain, "movedate").agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*grain)
    so_far = whole.orderBy("movedate").rowsBetween(Window.unboundedPreceding, 0)
    closing = daily.select(
        *[F.col(m).alias(f"_m{i}") for i, m in enumerate(grain)], F.col("movedate").alias("target_date"),
        F.coalesce(F.sum("_sum").over(so_far), F.lit(0)).cast(DEC).alias("_closing"),
        F.sum("_rows").over(so_far).alias("_then"),
        F.coalesce(F.sum(F.when(F.col("movedate") <= F.lit(as_at), F.col("_rows"))).over(whole), F.lit(0)).alias("_now"),
    )
    wanted = mismatches.join(_account_rows(accounts), ["clntcode", "accounts"])
    same = [wanted[c] == closing[f"_m{i}"] for i, c in enumerate(summed_by)]
    agreeing = closing.join(wanted, [*same, F.abs(F.col("_closing") * F.col("_times")) == F.abs(F.col("ttl_balance"))])
    distance = F.struct(F.abs(F.datediff("target_date", F.lit(as_at))), "target_date")
    nearest = agreeing.groupBy(*own).agg(F.min_by(F.struct("target_date", "_then", "_now"), distance).alias("_at"))
    return nearest.select(*own, "_at.target_date", F.abs(F.col("_at._then") - F.col("_at._now")).alias("movements"))


def _per_domain(
    sides: Sides, dates: RunDates, balance_types: Sequence[str], until: dt.date | None,
    explain: Callable[[DataFrame, DataFrame, DataFrame, dict[str, str]], DataFrame],
) -> DataFrame:
    """``explain`` applied to the mismatches of cash and of positions, each with the movements that its balances sum.

    With ``until``, later movements are left out.
    """
    s, none, accounts = sides.source, F.lit(None).cast("string"), source_account_map(sides)
    comparable = (F.col("status") == MISMATCH) & F.col("accounts").isNotNull() & F.col("balance").isNotNull() & F.col("ttl_balance").isNotNull()

    def summed(movements: DataFrame) -> DataFrame:
        """The movements that closing balances sum, with trimmed client codes."""
        kept = movements.where((F.col("accountnature") == "client") & F.col("balancetype").isin(list(balance_types)))
        return balances.eligible_source_clients(kept if until is None else kept.where(F.col("movedate") <= F.lit(until)))

    cash = reconcile_cash(sides, balance_types, dates, explain=False).where(comparable).select(
        "balancetype", "clntcode", "accounts", "ccy", "balance", "ttl_balance", "source_ccy")
    cash = explain(cash, summed(s.read("cash_movements")), accounts, {
        "balancetype": "balancetype", "clntcode": "clntcode", "source_ccy": "ccy"})
    positions = reconcile_positions(sides, balance_types, dates, explain=False).where(comparable).select(
        "balancetype", "clntcode", "accounts", "instrument", "marketid", "balance", "ttl_balance", "source_instrument")
    mapped = balances.map_markets(summed(s.read("position_movements")), s.read("market_map"))
    positions = explain(positions, mapped, accounts, {
        "balancetype": "balancetype", "clntcode": "clntcode", "marketid": "marketid", "source_instrument": "instrument"})
    cash = cash.withColumns({"domain": F.lit("Cash"), "instrument": none, "marketid": none})
    positions = positions.withColumns({"domain": F.lit("Instrument"), "ccy": none})
    return cash.drop("source_ccy").unionByName(positions.drop("source_instrument"))


def missing_posting_candidates(sides: Sides, dates: RunDates = DEFAULT_DATES, balance_types: Sequence[str] = BALANCE_TYPES) -> DataFrame:
    """For each mismatched balance, the single source movements whose absence from the target would explain it.

    One row per mismatch and distinct date and amount; ``copies`` movements have
    both.  A movement can explain several accounts of its client.
    """
    return _per_domain(sides, dates, balance_types, dates.as_at, _explaining_movements).select(
        *MISMATCH_COLUMNS, "movedate", "amount", "copies")


def cutoff_date_gaps(sides: Sides, dates: RunDates = DEFAULT_DATES, balance_types: Sequence[str] = BALANCE_TYPES) -> DataFrame:
    """Mismatches where the target shows the source's closing balance of another date: it runs behind or ahead.

    ``target_date`` is the agreeing date nearest to the as-at date, the earlier
    one at a tie; ``movements`` is how many movements lie between the two.
    """
    return _per_domain(sides, dates, balance_types, None, partial(_agreeing_dates, as_at=dates.as_at)).select(
        *MISMATCH_COLUMNS, "target_date", "movements")


def prices_on(catalog: Catalog, day: dt.date) -> DataFrame:
    """``(instrument, price, tradingccy)`` of every instrument at the end of ``day``; later changes do not matter."""
    end = dt.datetime.combine(day, dt.time.max)
    versions = history.instrument_versions(catalog, carry=("price", "tradingccy"))
    return latest_versions(versions, moment(end)).select(F.col("logkey").alias("instrument"), "price", "tradingccy")


def position_break_value(sides: Sides, dates: RunDates = DEFAULT_DATES, balance_type: str = "L") -> DataFrame:
    """Every securities position that fails to reconcile, with its gap and what that is worth on the as-at date.

    The side that is absent counts as 0; any other null amount gives a null gap.
    Values are in the instrument's trading currency, null without a price.
    """
    rows = reconcile_positions(sides, balance_type, dates, explain=False).where(F.col("status") != MATCHED)
    source = F.when(F.col("status") == TARGET_ONLY, F.lit(0).cast(DEC)).otherwise(F.abs("balance"))
    target = F.when(F.col("status") == SOURCE_ONLY, F.lit(0).cast(DEC)).otherwise(F.abs("ttl_balance"))
    target_side = {"clntcode": "ttl_clientid", "accounts": "ttl_accountseq", "marketid": "ttl_marketid", "instrument": "ttl_instrument"}
    breaks = rows.select(
        *[F.when(F.col("status") == TARGET_ONLY, F.col(t).cast("string")).otherwise(F.col(c)).alias(c) for c, t in target_side.items()],
        "status", F.abs(source - target).cast(DEC).alias("gap"),
    )
    return breaks.join(prices_on(sides.source, dates.as_at), "instrument", "left").select(
        *target_side, "status", "gap", "price", "tradingccy", (F.col("gap").cast("double") * F.col("price").cast("double")).alias("value")
    )
