"""Everyday table work on the reconciliation tables: filters, lookups, pages, counts and bulk edits.

Each function reads from a catalog and applies the generic operators in
``ledgerlens.operators.filters`` and ``ledgerlens.operators.edits`` with the
parameters an operator of the reconciliation desk typically uses; the
parameters are keyword arguments so other values can be passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import alias_currency, encode_account_type, lower_camel_case, trim_ascii, trim_strings
from ledgerlens.functions.text import upper_camel_case
from ledgerlens.operators import edits, filters
from ledgerlens.sources.catalog import Catalog

CUTOFF = dt.datetime(2025, 12, 20)
CASH_MEASURE_COLUMNS = ("ledgerbal", "csettled", "cmanualhold")


# Cleaning jobs.

def trim_columns(catalog: Catalog, table: str = "cash_accounts") -> DataFrame:
    """Every string column trimmed of characters at or below U+0020; other columns unchanged."""
    return trim_strings(catalog.read(table))


def alias_currencies(catalog: Catalog) -> DataFrame:
    """Cash movements with legacy currency codes rewritten to ISO codes."""
    m = catalog.read("cash_movements")
    return m.withColumn("ccy", alias_currency("ccy"))


def encode_account_types(catalog: Catalog) -> DataFrame:
    """Client account types with their account number (null for unknown types)."""
    t = catalog.read("client_account_types")
    return t.select("clntcode", "accttype", encode_account_type("accttype").alias("acctcode"))


def normalize_log_columns(catalog: Catalog, upper: bool = False) -> DataFrame:
    """Each distinct logged column name and its camel-case form."""
    names = catalog.read("change_log").select("logcolumn").distinct()
    fn = upper_camel_case if upper else lower_camel_case
    return names.withColumn("name", fn("logcolumn"))


# Filters.

def filter_null_measures(catalog: Catalog, negate: bool = False) -> DataFrame:
    """Target cash rows with any null balance measure (or, negated, none null)."""
    cond = filters.any_null(CASH_MEASURE_COLUMNS)
    return catalog.read("cash_accounts").where(~cond if negate else cond)


def filter_compare_orders(catalog: Catalog, time: dt.datetime = CUTOFF, status: str = "Success") -> DataFrame:
    """Queued orders at or after ``time`` with ``mqstatus`` equal to ``status``."""
    cond = filters.compare("mqdatetime", ">=", time) & filters.compare("mqstatus", "=", status)
    return filters.keep(catalog.read("queued_orders"), cond)


def filter_like_subaccount(catalog: Catalog, pattern: str = "K%01", negate: bool = False) -> DataFrame:
    return filters.keep(catalog.read("queued_orders"), filters.like("subaccountid", pattern, negate))


def filter_like_insensitive_names(catalog: Catalog, pattern: str = "%ka%") -> DataFrame:
    return filters.keep(catalog.read("client_register"), filters.like_insensitive("clntname", pattern))


def filter_in_markets(catalog: Catalog, markets: Sequence[str | None] = ("HKEX", "US"), negate: bool = False) -> DataFrame:
    return filters.keep(catalog.read("position_accounts"), filters.in_list("marketid", markets, negate))


def filter_between_amounts(catalog: Catalog, low=0, high=10000, negate: bool = False) -> DataFrame:
    return filters.keep(catalog.read("cash_accounts"), filters.between("ledgerbal", low, high, negate))


def filter_any_of_groups(catalog: Catalog, groups=None) -> DataFrame:
    """Change-log rows meeting any of several AND groups (default: instrument price updates, or
    extended-attribute cells without a value)."""
    if groups is None:
        groups = [
            [F.col("logtable") == "Instrument", F.col("logaction") == "UPDATE", F.col("logcolumn") == "Price"],
            [F.col("logtable") == "InstrumentExt", F.col("aftervalue").isNull()],
        ]
    log = filters.project(catalog.read("change_log"), with_binary=False)
    return filters.keep(log, filters.any_of(groups))


def filter_orders_by_date(catalog: Catalog, dates: Sequence[dt.date | str] = ("2025-12-22", "2025-12-23")) -> DataFrame:
    return filters.keep(catalog.read("queued_orders"), filters.on_dates("mqdate", dates))


def project_log_columns(catalog: Catalog, with_binary: bool = False) -> DataFrame:
    return filters.project(catalog.read("change_log"), with_binary)


def distinct_rows(catalog: Catalog, table: str = "client_account_types") -> DataFrame:
    return catalog.read(table).distinct()


def count_rows(catalog: Catalog, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Row counts of the target tables and the log, with and without each one's usual filter."""
    orders = catalog.read("queued_orders")
    eligible = F.col("mqstatus").isNotNull() & (F.col("mqstatus") != "Fail") & filters.compare("mqdatetime", ">=", cutoff)
    parts = [
        filters.count_rows(catalog.read("cash_accounts"), F.col("ledgerbal") != 0).withColumn("table_name", F.lit("cash_accounts")),
        filters.count_rows(orders, eligible).withColumn("table_name", F.lit("queued_orders")),
        filters.count_rows(catalog.read("change_log"), F.col("logtable") == "Instrument").withColumn(
            "table_name", F.lit("change_log")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", "filtered")


def resent_order_messages(catalog: Catalog) -> DataFrame:
    """Messages (time, host and order reference) stored more than once, and their extra rows, per host and day."""
    rows = catalog.read("queued_orders").groupBy(
        "mqdatetime", trim_ascii("hostname").alias("hostname"), trim_ascii("orderrefid").alias("orderrefid")
    ).count().where("count > 1")
    return rows.groupBy("hostname", F.to_date("mqdatetime").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("count") - 1).alias("resends")
    )


def page_orders(catalog: Catalog, skip: int = 1000, take: int = 100) -> DataFrame:
    """One page of queued orders ordered by time, host, order reference, then every other column."""
    orders = catalog.read("queued_orders")
    first = ["mqdatetime", "hostname", "orderrefid"]
    order = [F.col(c).asc_nulls_first() for c in first + [c for c in orders.columns if c not in first]]
    # The day, hour and minute of the order time as text: no time zone comes in.
    ranges = [F.substring(F.col("mqdatetime").cast("string"), 1, n) for n in (10, 13, 16)]
    return filters.deep_page(orders, order, skip, take, ranges)


# Bulk edits with a condition (no input rows to build).

def update_where(catalog: Catalog) -> DataFrame:
    """Target cash rows in JPY get a zero manual hold and a null today-buy amount."""
    df = catalog.read("cash_accounts")
    return edits.update_where(df, trim_ascii("currencyid") == "JPY", {"cmanualhold": 0, "ctodaybuy": None})


def patch_where(catalog: Catalog) -> DataFrame:
    """As ``update_where`` but null values leave the old value: only the hold becomes zero."""
    df = catalog.read("cash_accounts")
    return edits.patch_where(df, trim_ascii("currencyid") == "JPY", {"cmanualhold": 0, "ctodaybuy": None})


def delete_where(catalog: Catalog, condition=None, everything: bool = False) -> DataFrame:
    """Queued orders without the failed ones (null status rows stay)."""
    df = catalog.read("queued_orders")
    if everything:
        return edits.delete_where(df, None)
    return edits.delete_where(df, condition if condition is not None else F.col("mqstatus") == "Fail")
