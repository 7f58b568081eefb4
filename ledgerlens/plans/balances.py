"""Source-side balances: closing amounts, client filter, account mapping and totals.

The source system keeps movements; a closing balance is the sum of a
client's movements up to the as-at date.  Each client is mapped to target
account numbers from its active account types, and the closing amounts are
totalled per client, target account and currency (or target market and
instrument for positions) so they can be compared with the target system.

Every total is aggregated before it is joined: movements collapse to closing
groups map-side, and the account fan-out multiplies per-client totals rather
than individual movements.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import alias_currency, trim_ascii, trim_strings
from ledgerlens.schemas import DEC

CASH_GRAIN = ("clntcode", "accttype", "market", "ccy", "balancetype")
POSITION_GRAIN = ("clntcode", "accttype", "market", "tradingccy", "instrument", "balancetype")


def _as_date(value: dt.date | str) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def closing_as_at(movements: DataFrame, grain: tuple[str, ...], as_at: dt.date | str) -> DataFrame:
    """Closing amount per grain at ``as_at``: client-nature movements on or before it.

    Keys are kept as stored (untrimmed, case kept, nulls grouped); null
    amounts are skipped and a group of only nulls closes at 0.  Repeated
    identical movements all count.
    """
    kept = movements.where((F.col("accountnature") == "client") & (F.col("movedate") <= _as_date(as_at)))
    return kept.groupBy(*grain).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DEC).alias("asat")
    )


def cash_closing_as_at(movements: DataFrame, as_at: dt.date | str) -> DataFrame:
    return closing_as_at(movements, CASH_GRAIN, as_at)


def position_closing_as_at(movements: DataFrame, as_at: dt.date | str) -> DataFrame:
    return closing_as_at(movements, POSITION_GRAIN, as_at)


def date_array(dates: Sequence[dt.date]) -> F.Column:
    return F.array(*[_as_date(d) for d in sorted(set(dates))])


def first_from(days: F.Column, day: F.Column) -> F.Column:
    """Place, from 0, of the first of ``days`` that is not before ``day``."""
    return F.size(F.filter(days, lambda d: d < day))


def days_held(days: F.Column, place: str, key: Sequence[str]) -> F.Column:
    """The ``days`` on which a row of ``key`` holds: from its place up to that of the key's next row."""
    until = F.coalesce(F.lead(place).over(Window.partitionBy(*key).orderBy(place)), F.size(days))
    return F.slice(days, F.col(place) + 1, until - F.col(place))


def closing_on_dates(movements: DataFrame, grain: tuple[str, ...], dates: Sequence[dt.date]) -> DataFrame:
    """``closing_as_at`` for each of ``dates`` from one pass over the movements, with the date as ``asatdate``.

    Movements are summed between one date and the next; running sums of these,
    one row per date at most, give the closing amounts.
    """
    days = date_array(dates)
    kept = movements.where((F.col("accountnature") == "client") & (F.col("movedate") <= _as_date(max(dates))))
    sums = kept.groupBy(*grain, first_from(days, F.col("movedate")).alias("_at")).agg(F.sum("amount").alias("_sum"))
    in_order = Window.partitionBy(*grain).orderBy("_at")
    total = F.coalesce(F.sum("_sum").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast(DEC)
    held = sums.select(*grain, total.alias("asat"), days_held(days, "_at", grain).alias("_days"))
    return held.select(F.explode("_days").alias("asatdate"), *grain, "asat")


def eligible_source_clients(closing: DataFrame) -> DataFrame:
    """Drop rows without a client code or whose code starts with ``C``/``c``, then trim the code.

    The prefix test looks at the raw first character, so ``' C01'`` is kept
    and becomes ``C01``.  Trimming can make two rows share a key; both stay.
    """
    first = F.substring("clntcode", 1, 1)
    kept = closing.where(F.col("clntcode").isNotNull() & ~first.isin("C", "c"))
    return kept.withColumn("clntcode", trim_ascii("clntcode"))


def active_client_accounts(register: DataFrame, account_types: DataFrame) -> DataFrame:
    """Distinct (client, account type, lender, borrower) of registered clients with ``active = 'Yes'``."""
    types = trim_strings(account_types).where(F.col("active") == "Yes")
    clients = register.select(trim_ascii("clntcode").alias("clntcode"))
    return (
        types.join(clients, "clntcode", "left_semi")
        .select("clntcode", "accttype", "lender", "borrower")
        .distinct()
    )


def cheque_settled_clients(settlement: DataFrame) -> DataFrame:
    """Distinct clients with a CASH account settled by CHEQUE (exact, after trimming)."""
    s = trim_strings(settlement)
    return s.where((F.col("settlemethod") == "CHEQUE") & (F.col("accttype") == "CASH")).select("clntcode").distinct()


def account_map(register: DataFrame, account_types: DataFrame, settlement: DataFrame) -> DataFrame:
    """Target account number for each active account type of each client.

    First true rule: cheque-settled client ``3``; CASH or CUST ``1``; MRGN
    ``2``; lender or borrower ``Y`` ``4``; otherwise null.  One row per
    active account type, so equal rows can repeat for one client.
    """
    active = active_client_accounts(register, account_types)
    cheque = cheque_settled_clients(settlement).withColumn("_cheque", F.lit(True))
    flagged = active.join(cheque, "clntcode", "left")
    code = (
        F.when(F.col("_cheque"), F.lit("3"))
        .when(F.col("accttype").isin("CASH", "CUST"), F.lit("1"))
        .when(F.col("accttype") == "MRGN", F.lit("2"))
        .when((F.col("lender") == "Y") | (F.col("borrower") == "Y"), F.lit("4"))
    )
    return flagged.select(F.col("clntcode").alias("accountcode"), code.alias("defaulttradingacc"))


def _fan_out(per_client: DataFrame, accounts: DataFrame, grain: list[str]) -> DataFrame:
    """Give every mapped account of a client the client's whole total (equal map rows add up)."""
    mapped = per_client.join(
        accounts.select(F.col("accountcode").alias("clntcode"), F.col("defaulttradingacc").alias("accounts")),
        "clntcode",
        "inner",
    )
    return mapped.groupBy("clntcode", "accounts", *grain).agg(F.sum("balance").cast(DEC).alias("balance"))


def _of_types(closing: DataFrame, balance_types: str | Sequence[str]) -> DataFrame:
    types = [balance_types] if isinstance(balance_types, str) else list(balance_types)
    return closing.where(F.col("balancetype").isin(types))


def cash_source_totals_by_type(
    closing: DataFrame, accounts: DataFrame, balance_types: Sequence[str], dedupe_accounts: bool = False,
    alias_before_sum: bool = False,
) -> DataFrame:
    """Source cash balances of several balance types in one pass, keyed by ``balancetype`` first.

    ``dedupe_accounts`` counts a client's equal account numbers once, so its
    total is not multiplied; ``alias_before_sum`` merges a legacy currency with
    the ISO code it stands for.  ``source_ccy`` is the currency as it was summed.
    """
    eligible = eligible_source_clients(_of_types(closing, balance_types))
    if dedupe_accounts:
        accounts = accounts.distinct()
    if alias_before_sum:
        eligible = eligible.withColumn("ccy", alias_currency("ccy"))
    per_client = eligible.groupBy("balancetype", "clntcode", "ccy").agg(F.sum("asat").alias("balance"))
    totals = _fan_out(per_client, accounts, ["balancetype", "ccy"])
    return totals.select(
        "balancetype", "clntcode", "accounts", alias_currency("ccy").alias("ccy"), "balance", F.col("ccy").alias("source_ccy")
    )


def cash_source_totals(closing: DataFrame, accounts: DataFrame, balance_type: str) -> DataFrame:
    """Source cash balance per (client, target account, currency) for one balance type.

    Currencies are aliased after summing, so ``RMB`` and ``CNY`` stay two rows.
    """
    return cash_source_totals_by_type(closing, accounts, [balance_type]).drop("balancetype", "source_ccy")


def map_markets(closing: DataFrame, markets: DataFrame) -> DataFrame:
    """Translate source market codes to target markets; rows with no usable mapping drop out.

    The join is exact and untrimmed; Spark broadcasts the market table if its size in bytes allows.
    """
    usable = markets.where(F.col("ttlmarketid").isNotNull() & (F.col("ttlmarketid") != "")).select(
        "market", F.col("ttlmarketid").alias("marketid"), F.col("ttlboardid").alias("boardid")
    )
    return closing.join(usable, "market", "inner").select(*closing.columns, "marketid", "boardid")


def position_source_totals_by_type(
    closing: DataFrame, accounts: DataFrame, markets: DataFrame, balance_types: Sequence[str],
    dedupe_accounts: bool = False, trim_before_sum: bool = False,
) -> DataFrame:
    """Source positions of several balance types in one pass, keyed by ``balancetype`` first.

    ``dedupe_accounts`` is that of the cash totals; ``trim_before_sum`` merges
    instrument codes that differ only by blanks around them.
    ``source_instrument`` is the code as it was summed.
    """
    eligible = eligible_source_clients(_of_types(closing, balance_types))
    if dedupe_accounts:
        accounts = accounts.distinct()
    if trim_before_sum:
        eligible = eligible.withColumn("instrument", trim_ascii("instrument"))
    per_market = eligible.groupBy("balancetype", "clntcode", "market", "instrument").agg(F.sum("asat").alias("asat"))
    mapped = map_markets(per_market, markets)
    per_client = mapped.groupBy("balancetype", "clntcode", "marketid", "instrument").agg(F.sum("asat").alias("balance"))
    totals = _fan_out(per_client, accounts, ["balancetype", "marketid", "instrument"])
    return totals.select(
        "balancetype", "clntcode", "accounts", "marketid", trim_ascii("instrument").alias("instrument"), "balance",
        F.col("instrument").alias("source_instrument"),
    )


def position_source_totals(
    closing: DataFrame, accounts: DataFrame, markets: DataFrame, balance_type: str
) -> DataFrame:
    """Source quantity per (client, target account, target market, instrument) for one balance type.

    The instrument is trimmed only after grouping, so two groups can end up
    with one key; both rows stay.
    """
    return position_source_totals_by_type(closing, accounts, markets, [balance_type]).drop("balancetype", "source_instrument")
