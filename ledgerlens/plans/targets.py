"""Target-side tables: trimmed balances, one row per key, and key types aligned with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_ascii, trim_strings
from ledgerlens.operators.reconcile import choose_one_per_key

# Balance type -> target measure column.
CASH_MEASURES = {"L": "ledgerbal", "O": "csettled", "D": "cmanualhold"}
POSITION_MEASURES = {"L": "ledgerqty", "O": "tsettled", "D": "tmanualhold"}

# In-flight amounts on the target: inactive, today and today-confirmed, buy and sell.
CASH_INFLIGHT = ("cinactivebuy", "cinactivesell", "ctodaybuy", "ctodaysell", "ctodayconfirmbuy", "ctodayconfirmsell")
POSITION_INFLIGHT = (
    "tinactivebuy", "tinactivesell", "ttodaybuy", "ttodaysell", "ttodayconfirmbuy", "ttodayconfirmsell"
)

CASH_TARGET_KEYS = ("clientid", "accountseq", "currencyid")
POSITION_TARGET_KEYS = ("clientid", "tradingaccseq", "marketid", "instrumentid")


def account_text(c: str) -> F.Column:
    """An integer account number as the source writes it: decimal text, no leading zeros."""
    return F.col(c).cast("string")


def align_key_types(accounts: DataFrame) -> DataFrame:
    """Target cash keys in the source's form: trimmed codes and the account number as text."""
    return accounts.select(
        trim_ascii("clientid").alias("clientid"),
        account_text("accountseq").alias("account"),
        trim_ascii("currencyid").alias("currencyid"),
    )


def dedupe_target_accounts(accounts: DataFrame) -> DataFrame:
    """One trimmed cash row per (client, account, currency): least ledger, settled, hold; nulls last."""
    trimmed = trim_strings(accounts)
    best = choose_one_per_key(trimmed, list(CASH_TARGET_KEYS), list(CASH_MEASURES.values()))
    return best.select(*accounts.columns)


def cash_target(accounts: DataFrame, measure: str) -> DataFrame:
    """Trimmed target cash rows with the columns a reconciliation reads."""
    cols = [*CASH_TARGET_KEYS, measure, *CASH_INFLIGHT]
    return trim_strings(accounts.select(*dict.fromkeys(cols))).withColumn("_acct", account_text("accountseq"))


def position_target(accounts: DataFrame, measure: str) -> DataFrame:
    """Trimmed target position rows with the columns a reconciliation reads."""
    cols = [*POSITION_TARGET_KEYS, measure, *POSITION_INFLIGHT]
    return trim_strings(accounts.select(*dict.fromkeys(cols))).withColumn("_acct", account_text("tradingaccseq"))


def _stacked(accounts: DataFrame, keys: tuple[str, ...], measures: dict[str, str], inflight: tuple[str, ...],
             balance_types, account_col: str) -> DataFrame:
    """One trimmed row per target row and balance type, the type's measure in ``_measure``.

    The measures are stacked with one ``explode`` over a single scan, so
    reconciling several balance types reads the target table once.
    """
    types = [balance_types] if isinstance(balance_types, str) else list(balance_types)
    stack = F.array(*[F.struct(F.lit(t).alias("balancetype"), F.col(measures[t]).alias("_measure")) for t in types])
    base = trim_strings(accounts.select(*dict.fromkeys([*keys, *[measures[t] for t in types], *inflight])))
    return base.select(
        *keys, F.inline(stack), *inflight, account_text(account_col).alias("_acct")
    )


def cash_target_by_type(accounts: DataFrame, balance_types) -> DataFrame:
    """Trimmed target cash rows, one per balance type, with the type's measure in ``_measure``."""
    return _stacked(accounts, CASH_TARGET_KEYS, CASH_MEASURES, CASH_INFLIGHT, balance_types, "accountseq")


def position_target_by_type(accounts: DataFrame, balance_types) -> DataFrame:
    """Trimmed target position rows, one per balance type, with the type's measure in ``_measure``."""
    return _stacked(accounts, POSITION_TARGET_KEYS, POSITION_MEASURES, POSITION_INFLIGHT, balance_types, "tradingaccseq")
