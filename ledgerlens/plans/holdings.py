"""What clients' securities were worth at several dates, from one pass over movements and price history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_ascii
from ledgerlens.plans import balances, history
from ledgerlens.sources.catalog import Catalog


def month_ends(first_year: int, last_year: int) -> list[dt.date]:
    """The last day of every month of these years."""
    firsts = [dt.date(y, m, 1) for y in range(first_year, last_year + 1) for m in range(1, 13)][1:]
    return [d - dt.timedelta(days=1) for d in [*firsts, dt.date(last_year + 1, 1, 1)]]


def prices_on_dates(catalog: Catalog, dates: Sequence[dt.date]) -> DataFrame:
    """``(asatdate, instrument, price, tradingccy)`` at the end of each date, for instruments that existed then.

    The versions between two dates shrink to the last of them before they are
    put in order, so a busy instrument has one row per date at most.
    """
    days = balances.date_array(dates)
    versions = history.instrument_versions(catalog, carry=("price", "tradingccy"))
    known = versions.where(F.to_date("logdatetime") <= F.lit(max(dates)))
    # An update made at the time of an insert is the later version of the two.
    latest = known.groupBy("logkey", balances.first_from(days, F.to_date("logdatetime")).alias("_at")).agg(
        F.max_by(F.struct("price", "tradingccy"), F.struct("logdatetime", "logaction")).alias("_row"))
    held = latest.select(F.col("logkey").alias("instrument"), "_row.*", balances.days_held(days, "_at", ["logkey"]).alias("_days"))
    return held.select(F.explode("_days").alias("asatdate"), "instrument", "price", "tradingccy")


def holdings_value(catalog: Catalog, dates: Sequence[dt.date], balance_type: str = "L") -> DataFrame:
    """Number and value of every client's holdings at each date, per trading currency of the instruments.

    A holding without a price counts as ``unpriced`` and adds nothing; holdings
    of 0 are left out.
    """
    moved = catalog.read("position_movements").where(F.col("balancetype") == balance_type)
    moved = moved.withColumns({c: trim_ascii(c) for c in ("clntcode", "instrument")})
    held = balances.closing_on_dates(moved, ("clntcode", "instrument"), dates).where(F.col("asat") != 0)
    priced = held.join(prices_on_dates(catalog, dates), ["asatdate", "instrument"], "left")
    value = F.sum(F.col("asat").cast("double") * F.col("price").cast("double"))
    return priced.groupBy(F.col("asatdate").alias("monthend"), "clntcode", "tradingccy").agg(
        F.count(F.lit(1)).alias("holdings"), F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.coalesce(value, F.lit(0.0)).alias("value"))
