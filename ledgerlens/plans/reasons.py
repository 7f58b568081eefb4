"""Explanations for mismatched balances.

Three kinds of evidence explain why a source balance and its target row
differ:

* **Timegap** - the difference equals the target's in-flight amounts;
* **MQTimegap** - the balance equals the queued order deltas of the client's
  sub-accounts since the order cut-off;
* **known issue** - a user-listed issue with the same client, currency (or
  market and instrument) and amount; its remark becomes the reason.

Each is an aggregate joined to the reconciled rows on its key, never a
per-row lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_ascii
from ledgerlens.functions.values import moment, signed_decimal_text
from ledgerlens.operators.contains_join import contains_totals
from ledgerlens.schemas import DEC

TIMEGAP, MQ_TIMEGAP = "Timegap", "MQTimegap"


def inflight_total(amounts: Sequence[str]) -> Column:
    """Sum of the absolute in-flight amounts; null if any of them is null."""
    total = None
    for c in amounts:
        term = F.abs(F.col(c))
        total = term if total is None else total + term
    return total.cast(DEC)


def timegap_flag(balance: Column, measure: Column, inflight: Column) -> Column:
    """``abs(abs(balance) - abs(measure)) == inflight``; null when any operand is null."""
    return F.abs(F.abs(balance) - F.abs(measure)) == inflight


def eligible_orders(orders: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Orders that count toward queue gaps: status present and not exactly ``Fail``, at or after the cut-off."""
    return orders.where(
        F.col("mqstatus").isNotNull() & (F.col("mqstatus") != "Fail") & (F.col("mqdatetime") >= moment(cutoff))
    )


def order_deltas_parsed(orders: DataFrame) -> DataFrame:
    """Order deltas read as decimals, with flags for texts that cannot be read."""
    cash_text, qty_text = trim_ascii("cashledgerdelta"), trim_ascii("instledgerdelta")
    cash, qty = signed_decimal_text(cash_text), signed_decimal_text(qty_text)
    return orders.select(
        "mqdatetime", "hostname", "orderrefid",
        cash.alias("cash"), qty.alias("qty"),
        (F.col("cashledgerdelta").isNull() | cash.isNotNull()).alias("cash_ok"),
        (F.col("instledgerdelta").isNull() | qty.isNotNull()).alias("qty_ok"),
    )


def unreadable_deltas(orders: DataFrame) -> DataFrame:
    """Orders with a non-null delta text that cannot be read as a decimal, for the quarantine table."""
    flags = orders.select(
        "*",
        (F.col("cashledgerdelta").isNull() | signed_decimal_text(trim_ascii("cashledgerdelta")).isNotNull()).alias("cash_ok"),
        (F.col("instledgerdelta").isNull() | signed_decimal_text(trim_ascii("instledgerdelta")).isNotNull()).alias("qty_ok"),
    )
    return flags.where(~F.col("cash_ok") | ~F.col("qty_ok"))


def cash_queue_totals(orders: DataFrame, codes: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Per client code: sum of absolute cash deltas of eligible orders whose sub-account contains it."""
    deltas = eligible_orders(orders, cutoff).select(
        "subaccountid", F.abs(signed_decimal_text(trim_ascii("cashledgerdelta"))).alias("qsum")
    )
    return contains_totals(deltas, "subaccountid", ["qsum"], codes, "clntcode")


def position_queue_totals(orders: DataFrame, codes: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Per (client code, instrument): absolute quantity deltas of the client's orders in that instrument."""
    deltas = eligible_orders(orders, cutoff).select(
        "subaccountid",
        trim_ascii("instrumentid").alias("instrument"),
        F.abs(signed_decimal_text(trim_ascii("instledgerdelta"))).alias("qsum"),
    )
    return contains_totals(deltas, "subaccountid", ["qsum"], codes, "clntcode", ["instrument"])


def issue_remarks(issues: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One remark per issue key and absolute amount: least amount, then least remark, nulls last."""
    pick = F.min(F.struct(F.col("issueamt"), F.col("rem").isNull().alias("_nr"), F.col("rem")))
    return (
        issues.where(F.col("issueamt").isNotNull())
        .groupBy(*keys, F.abs("issueamt").cast(DEC).alias("_issueabs"))
        .agg(pick.alias("_pick"))
        .select(*keys, "_issueabs", F.col("_pick.rem").alias("remark"))
    )


# Evidence functions: each adds columns to reconciled rows.


def inflight_evidence(prefix: str, amounts: Sequence[str]):
    def add(rows: DataFrame) -> DataFrame:
        total = inflight_total([prefix + c for c in amounts])
        rows = rows.withColumn("inflight", total)
        return rows.withColumn("timegap", timegap_flag(F.col("balance"), F.col(prefix + "balance"), F.col("inflight")))

    return add


def queue_evidence(totals: DataFrame, keys: Sequence[str]):
    """Join queue totals on ``keys``; ``qsum`` is 0 when no order applies."""

    def add(rows: DataFrame) -> DataFrame:
        joined = rows.join(totals.select(*keys, F.col("qsum").alias("_qsum")), list(keys), "left")
        qsum = F.coalesce(F.col("_qsum"), F.lit(0)).cast(DEC)
        return (
            joined.withColumn("qsum", qsum)
            .withColumn("mqtimegap", F.col("qsum") == F.abs(F.col("balance")))
            .drop("_qsum")
        )

    return add


def issue_evidence(remarks: DataFrame, pairs: Sequence[tuple[str, str]], amount: Column):
    """Join known-issue remarks: ``pairs`` maps row columns to issue columns; ``amount`` must equal the issue's absolute amount."""

    def add(rows: DataFrame) -> DataFrame:
        r = remarks.select(*[F.col(i).alias(f"_ik_{c}") for c, i in pairs], "_issueabs", "remark")
        cond = [rows[c] == r[f"_ik_{c}"] for c, _ in pairs] + [amount == r["_issueabs"]]
        return rows.join(r, cond, "left").drop(*[f"_ik_{c}" for c, _ in pairs], "_issueabs")

    return add


def ledger_explanation() -> Column:
    """First true of Timegap, MQTimegap, the known-issue remark."""
    return F.when(F.col("timegap"), F.lit(TIMEGAP)).when(F.col("mqtimegap"), F.lit(MQ_TIMEGAP)).otherwise(F.col("remark"))
