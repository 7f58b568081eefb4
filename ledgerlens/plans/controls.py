"""Control totals: where every row of an input went, so that nothing is lost unnoticed.

The counts of a table's outcomes add up to its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import lower_camel_case, trim_ascii
from ledgerlens.operators.replay import CHANGE_SET, INSERT, UPDATE
from ledgerlens.plans import history
from ledgerlens.plans.reconciliation import DEFAULT_DATES, RunDates, source_account_map
from ledgerlens.schemas import STAMP_COLUMNS
from ledgerlens.sources.catalog import Catalog, Sides


def movement_control_totals(sides: Sides, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Source movements per domain, balance type and outcome: reconciled, or the first reason why not.

    Every movement counts once, however many accounts its client has.  Movements
    are totalled per client and market before they meet the account and market maps.
    """
    s, code = sides.source, F.col("clntcode")
    accounts = source_account_map(sides).select(F.col("accountcode").alias("_code")).distinct().withColumn("_account", F.lit(True))
    markets = s.read("market_map").where(F.col("ttlmarketid") != "").select(F.col("market").alias("_market")).distinct().withColumn(
        "_mapped", F.lit(True))
    left_out = (
        F.when(~F.coalesce(F.col("accountnature") == "client", F.lit(False)), "not_client")
        .when(~F.coalesce(F.col("movedate") <= F.lit(dates.as_at), F.lit(False)), "after_asat")
        .when(code.isNull(), "no_code")
        .when(F.substring(code, 1, 1).isin("C", "c"), "excluded_code")
    )

    def totals(domain: str, table: str) -> DataFrame:
        moved = s.read(table).withColumn("_out", left_out)
        in_play = F.col("_out").isNull()
        market = F.when(in_play, F.col("market")) if domain == "Instrument" else F.lit(None).cast("string")
        sums = moved.groupBy("balancetype", "_out", F.when(in_play, trim_ascii("clntcode")).alias("_code"), market.alias("_market")).agg(
            F.count(F.lit(1)).alias("movements"), F.sum("amount").alias("amount"))
        outcome = F.when(~in_play, F.col("_out")).when(F.col("_account").isNull(), "no_account")
        joined = sums.join(accounts, "_code", "left")
        if domain == "Instrument":
            joined = joined.join(markets, "_market", "left")
            outcome = outcome.when(F.col("_mapped").isNull(), "no_market")
        return joined.groupBy(F.lit(domain).alias("domain"), "balancetype", outcome.otherwise("reconciled").alias("outcome")).agg(
            F.sum("movements").alias("movements"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,8)").alias("amount"))

    return totals("Cash", "cash_movements").unionByName(totals("Instrument", "position_movements"))


def log_cell_outcomes(catalog: Catalog) -> DataFrame:
    """Cells of the change log per table, column and outcome: applied to a version, or the first reason why not.

    Cells of one column of a change set are counted together before the change
    sets that the replay rejected are looked up, so a busy key collapses early.
    """
    log, specs = catalog.read("change_log"), history.REPLAYED_TABLES
    column = lower_camel_case(trim_ascii("logcolumn"))
    known = reduce(lambda a, b: a | b, [
        (F.col("logtable") == name) & column.isin([c for c in spec.columns if c not in STAMP_COLUMNS]) for name, spec in specs.items()])
    lost = (
        F.when(~F.coalesce(F.col("logtable").isin(list(specs)), F.lit(False)), "other_table")
        .when(~F.coalesce(F.col("logaction").isin(INSERT, UPDATE), F.lit(False)), "other_action")
        .when(F.coalesce(trim_ascii("tablekey1"), F.lit("")) == "", "no_key")
        .when(~F.coalesce(known, F.lit(False)), "unknown_column")
        .when(F.col("aftervalue").isNull(), "null_value")
    )
    in_play = F.col("_lost").isNull()
    place = {"logkey": trim_ascii("tablekey1"), "logaction": F.col("logaction"), "logdatetime": F.col("logdatetime"), "_column": column}
    cells = log.withColumn("_lost", lost).groupBy("logtable", "logcolumn", "_lost", *[F.when(in_play, c).alias(n) for n, c in place.items()]).agg(
        F.count(F.lit(1)).alias("_cells"), F.min("seqno").alias("_first"))
    # Spellings of one column meet here; each is one row by now.
    used = F.col("_first") == F.min("_first").over(Window.partitionBy("logtable", *place))
    rejects = history.history_rejects(catalog).withColumnRenamed("phase", "logaction")
    settled = cells.withColumn("_used", used.cast("long")).join(rejects, ["logtable", *CHANGE_SET], "left")
    whole = F.coalesce("_lost", "error")
    outcomes = F.when(whole.isNotNull(), F.array(F.struct(whole.alias("outcome"), F.col("_cells").alias("cells")))).otherwise(F.array(
        F.struct(F.lit("applied").alias("outcome"), F.col("_used").alias("cells")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("_cells") - F.col("_used")).alias("cells"))))
    return settled.select("logtable", "logcolumn", F.inline(outcomes)).where(F.col("cells") > 0).groupBy(
        "logtable", "logcolumn", "outcome").agg(F.sum("cells").alias("cells"))
