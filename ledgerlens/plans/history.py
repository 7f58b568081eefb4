"""Version history of reference data rebuilt from the change log, and views of the log itself.

``Instrument`` and ``InstrumentExt`` are replayed into typed full-row
version tables; the other queries describe the log: change sets, changed
keys, usable cells, typed values, activity per user and the busiest keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import lower_camel_case, trim_ascii
from ledgerlens.functions.values import day_of, moment as constant, parse_mixed_date, read_as
from ledgerlens.operators.replay import (
    Replayed,
    ReplaySpec,
    _kinds,
    latest_versions,
    log_cells,
    pivot_change_sets,
    rejected_change_sets,
    replay,
    typed_cells,
)
from ledgerlens.schemas import INSTRUMENT_EXT_VERSION, INSTRUMENT_VERSION, STAMP_COLUMNS
from ledgerlens.sources.catalog import Catalog

INSTRUMENT = ReplaySpec("Instrument", INSTRUMENT_VERSION)
INSTRUMENT_EXT = ReplaySpec("InstrumentExt", INSTRUMENT_EXT_VERSION)
REPLAYED_TABLES = {s.table: s for s in (INSTRUMENT, INSTRUMENT_EXT)}

DEFAULT_MOMENT = dt.datetime(2025, 6, 30)
MAX_STRING_LENGTH = 4000


def spec_for(table: str) -> ReplaySpec:
    """The replay spec of a logged table; any other table name is refused."""
    if table not in REPLAYED_TABLES:
        raise ValueError(f"no version table for {table!r}; known: {sorted(REPLAYED_TABLES)}")
    return REPLAYED_TABLES[table]


def replay_table(catalog: Catalog, table: str, scratch: str | None = None, carry: Sequence[str] | None = None) -> Replayed:
    return replay(catalog.read("change_log"), spec_for(table), scratch, carry)


def instrument_history(catalog: Catalog) -> DataFrame:
    """Accepted instrument change sets with their audit stamp (the full rows are in ``instrument_versions``)."""
    v = replay_table(catalog, "Instrument", carry=()).versions
    return v.select("logkey", "logaction", "logdatetime", "loghostname", "logusername", "date")


def instrument_versions(catalog: Catalog, carry: Sequence[str] | None = None) -> DataFrame:
    """The whole 69-column instrument version row of every accepted change set, or only its columns ``carry``."""
    return replay_table(catalog, "Instrument", carry=carry).versions


def instrument_ext_history(catalog: Catalog) -> DataFrame:
    """The whole 43-column extended-attribute version row of every accepted change set."""
    return replay_table(catalog, "InstrumentExt").versions


def history_rejects(catalog: Catalog) -> DataFrame:
    """Rejected change sets of both replayed tables, with the reason."""
    log = catalog.read("change_log")
    parts = [rejected_change_sets(log, s) for s in REPLAYED_TABLES.values()]
    return parts[0].unionByName(parts[1])


def latest_instrument_versions(catalog: Catalog, full: bool = False) -> DataFrame:
    """Each instrument's latest version; ``full`` returns the whole version row."""
    latest = latest_versions(instrument_versions(catalog, None if full else ()))
    return latest if full else latest.select("logkey", "logaction", "logdatetime")


def instrument_as_of(catalog: Catalog, moment: dt.datetime = DEFAULT_MOMENT, full: bool = False) -> DataFrame:
    """Each instrument's latest version at or before ``moment``; keys first inserted later are absent."""
    latest = latest_versions(instrument_versions(catalog, None if full else ()), constant(moment))
    return latest if full else latest.select("logkey", "logaction", "logdatetime")


def instrument_field_history(catalog: Catalog) -> DataFrame:
    """Per instrument and version column, each value with the time it took effect and the time it was replaced.

    Versions are turned into one row per column before they are put in order,
    so a busy instrument's history is spread over as many groups as it has
    columns.
    """
    fields = [f for f in INSTRUMENT_VERSION.fields if f.name not in STAMP_COLUMNS]
    texts = {
        f.name: F.substring(F.col(f.name).cast("string"), 1, 19) if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
        else F.col(f.name).cast("string")
        for f in fields
    }
    cells = F.array(*[F.struct(F.lit(n.lower()).alias("column"), t.alias("value")) for n, t in texts.items()])
    # An update made at the time of an insert is the later version of the two.
    at_once = instrument_versions(catalog).groupBy("logkey", "logdatetime").agg(F.max_by(cells, "logaction").alias("cells"))
    in_order = Window.partitionBy("logkey", "column").orderBy("logdatetime")
    changes = (
        at_once.select("logkey", "logdatetime", F.inline("cells"))
        .withColumn("before", F.lag("value").over(in_order))
        .where("NOT value <=> before")
        .withColumn("valid_to", F.lead("logdatetime").over(in_order))
    )
    return changes.where("value IS NOT NULL").select(
        "logkey", "column", "value", F.col("logdatetime").alias("valid_from"), "valid_to"
    )


def change_sets(catalog: Catalog) -> DataFrame:
    """Every change set of the log (all tables and actions), with cell counts and sequence range."""
    log = catalog.read("change_log").withColumn("logkey", trim_ascii("tablekey1")).where(F.col("logkey") != "")
    return log.groupBy("logtable", "logkey", "logaction", "logdatetime").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("aftervalue").alias("set_cells"),
        F.min("seqno").alias("first_seqno"),
        F.max("seqno").alias("last_seqno"),
    )


def pivot_changes(catalog: Catalog) -> DataFrame:
    """Each instrument change set as one wide row of its own text values, nothing carried over."""
    log = catalog.read("change_log")
    spec = INSTRUMENT
    cells = log_cells(log.where((F.col("logtable") == spec.table) & F.col("logaction").isin("INSERT", "UPDATE")))
    wide = pivot_change_sets(cells, spec)
    text_cols = [c for c in spec.columns if c not in STAMP_COLUMNS]
    return wide.select(
        "logkey", "logaction", "logdatetime", "first_seqno",
        F.col("_stamp.loghostname").alias("loghostname"), F.col("_stamp.logusername").alias("logusername"),
        day_of("logdatetime").alias("date"), *text_cols,
    )


def changed_keys(catalog: Catalog) -> DataFrame:
    """Distinct non-empty trimmed keys per logged table and action."""
    log = catalog.read("change_log")
    return (
        log.select("logtable", "logaction", trim_ascii("tablekey1").alias("logkey"))
        .where(F.col("logkey") != "")
        .distinct()
    )


def usable_log_cells(catalog: Catalog) -> DataFrame:
    """Trimmed, keyed cells that carry a value (an empty string is a value)."""
    cells = log_cells(catalog.read("change_log"))
    return cells.where(F.col("aftervalue").isNotNull()).select(
        "seqno", "logtable", "logkey", "logaction", "column", "aftervalue", "logdatetime"
    )


def typed_log_values(catalog: Catalog, table: str = "Instrument") -> DataFrame:
    """Usable cells of ``table`` naming a version column, cast to that column's type."""
    spec = spec_for(table)
    kinds = _kinds(spec.schema)
    cells = usable_log_cells(catalog).where(
        (F.col("logtable") == table) & F.col("column").isin([f.name for f in spec.schema.fields])
    )
    typed = typed_cells(cells, spec.schema)
    names = F.create_map(*[x for i, t in enumerate(kinds) for x in (F.lit(i), F.lit(t.simpleString()))])
    value_text = F.coalesce(*[F.col(f"_v{i}").cast("string") for i in range(len(kinds))])
    return typed.select(
        "seqno", "logkey", "column", "aftervalue",
        F.try_element_at(names, F.col("_kind")).alias("coltype"),
        F.when(F.col("_ok"), value_text).alias("value_text"),
        F.col("_ok").alias("ok"),
    )


def parse_mixed_dates(catalog: Catalog) -> DataFrame:
    """Distinct trimmed date texts of the instrument timestamp columns and what they parse to."""
    ts_cols = [f.name for f in INSTRUMENT_VERSION.fields if isinstance(f.dataType, T.TimestampNTZType)]
    log = catalog.read("change_log")
    texts = (
        log.where(lower_camel_case(trim_ascii("logcolumn")).isin(ts_cols) & F.col("aftervalue").isNotNull())
        .select(trim_ascii("aftervalue").alias("text"))
        .distinct()
    )
    return texts.withColumn("parsed", parse_mixed_date("text"))


def version_day(catalog: Catalog) -> DataFrame:
    """Each distinct change time and its day at 00:00."""
    return catalog.read("change_log").select("logdatetime").distinct().withColumn("day", day_of("logdatetime"))


def change_activity_by_user(catalog: Catalog) -> DataFrame:
    """Cells, change sets and keys changed per day, user and logged table (exact distinct counts)."""
    log = catalog.read("change_log").withColumn("_key", trim_ascii("tablekey1"))
    return log.groupBy(F.to_date("logdatetime").alias("day"), "logusername", "logtable").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("_key", "logaction", "logdatetime").alias("change_sets"),
        F.count_distinct("_key").alias("keys"),
    )


def approx_changed_keys_per_day(catalog: Catalog, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct changed keys per day and logged table (HyperLogLog++, ``rsd`` relative error)."""
    log = catalog.read("change_log")
    return log.groupBy(F.to_date("logdatetime").alias("day"), "logtable").agg(
        F.approx_count_distinct(trim_ascii("tablekey1"), rsd).alias("keys")
    )


def hot_instrument_changes(catalog: Catalog, top: int = 100) -> DataFrame:
    """The ``top`` (key, column) pairs of the instrument log with most cells, ties at the cut included.

    A bounded top-k gives the ``top`` largest counts as one array: the last is
    the cut, and a pair's dense rank is the place of its count among them.  The top-k
    also orders by the last change, so that it needs the same columns as the
    result and Spark aggregates the log once for both.
    """
    cells = usable_log_cells(catalog).where(F.col("logtable") == "Instrument")
    pairs = cells.groupBy("logkey", "column").agg(
        F.count(F.lit(1)).alias("cells"), F.max("logdatetime").alias("last_change")
    )
    largest = pairs.orderBy(F.desc("cells"), F.desc("last_change")).limit(top).agg(F.collect_set("cells")).scalar()
    return pairs.where(F.col("cells") >= F.array_min(largest)).select(
        "logkey", "column", "cells", "last_change",
        F.array_position(F.sort_array(largest, asc=False), F.col("cells")).cast("int").alias("rank"),
    )


def version_table_validation(versions: DataFrame, max_length: int = MAX_STRING_LENGTH) -> DataFrame:
    """Check version rows against the table's constraints: key present, strings fit, key unique.

    Problems: ``null_key`` (instrument or logdatetime null), ``too_long`` (a
    string over ``max_length`` characters), ``duplicate`` (instrument, market,
    logdatetime, logaction repeats; every copy is invalid).  Duplicates are
    counted by an aggregate and joined back, so a hot key is reduced map-side.
    """
    unique_key = ["instrument", "market", "logdatetime", "logaction"]
    too_long = F.lit(False)
    for c in [f.name for f in versions.schema.fields if isinstance(f.dataType, T.StringType)]:
        too_long = too_long | F.coalesce(F.length(c) > max_length, F.lit(False))
    # Looked at before the join, which then need not move texts that nobody asks for.
    versions = versions.withColumn("_too_long", too_long)
    counts = versions.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("_copies"))
    with_counts = versions.join(counts, [versions[c].eqNullSafe(counts[c]) for c in unique_key], "left").select(
        versions["*"], counts["_copies"]
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_copies") > 1, F.lit("duplicate")),
            F.when(F.col("instrument").isNull() | F.col("logdatetime").isNull(), F.lit("null_key")),
            F.when(F.col("_too_long"), F.lit("too_long")),
        )
    )
    return with_counts.withColumn("problems", problems).withColumn("valid", F.size("problems") == 0).drop("_copies", "_too_long")


def validated_instrument_versions(catalog: Catalog) -> DataFrame:
    checked = version_table_validation(instrument_versions(catalog))
    return checked.select("logkey", "logdatetime", "logaction", "valid", "problems")
