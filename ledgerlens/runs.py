"""Stored runs: each job's result written where it belongs, safe to rerun after a stop.

The functions in ``ledgerlens.jobs`` return DataFrames; these write them:

* reconciliations go to a table partitioned by as-at date, domain and balance
  type, replacing only the partitions of the run (dynamic overwrite);
* version histories are a full refresh, with rejected change sets in a
  reject table partitioned by logged table and phase, written only when any;
* late log rows are worked into a stored history without replaying the rest of it;
* checked version rows go to the version table, failing rows with their
  problems to a reject table;
* unreadable order deltas go to a quarantine table;
* order batches are appended as new files;
* market-map changes are merged into a snapshot table in one atomic commit.

Every write goes through Spark's job commit, so a stopped run leaves no half
partition behind, and rerunning the same inputs gives the same stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import moment as constant
from ledgerlens.operators import edits
from ledgerlens.operators.replay import late_keys, latest_versions, replay, replay_late
from ledgerlens.plans import history, reasons, reports
from ledgerlens.plans.reconciliation import DEFAULT_DATES, RunDates
from ledgerlens.sources import sinks
from ledgerlens.sources.catalog import Catalog, Sides

def store_reconciliation(
    sides: Sides, domain: str, balance_type: str, out_path: str, dates: RunDates = DEFAULT_DATES
) -> None:
    """One reconciliation written under ``asat_date=/domain=/balancetype=`` of the daily table.

    A rerun replaces only that partition, so the six reconciliations of a day
    can be run (and rerun) one by one into the same table.
    """
    owned = {"asat_date": str(dates.as_at), "domain": domain, "balancetype": balance_type}
    sinks.replace_owned(reports.daily_part(sides, domain, balance_type, dates), out_path, owned)


def store_history(catalog: Catalog, table: str, versions_path: str, rejects_path: str) -> bool:
    """Replace the whole version table of ``table``; write its rejects per table and phase when there are any.

    Returns whether any change set was rejected.
    """
    with sinks.scratch_folder(catalog.read("change_log").sparkSession) as scratch:
        out = history.replay_table(catalog, table, scratch)
        sinks.full_refresh(out.versions, versions_path)
        return sinks.write_when_any(out.rejects, rejects_path, {"logtable": table}, ["phase"])


def store_history_snapshot(log: DataFrame, table: str, path: str) -> None:
    """Versions and rejects of ``table`` as snapshot tables under ``path``, which ``restate_history`` keeps up to date."""
    with sinks.scratch_folder(log.sparkSession) as scratch:
        out = replay(log, history.spec_for(table), scratch)
        sinks.commit_snapshot(out.versions, f"{path}/versions")
        sinks.commit_snapshot(out.rejects, f"{path}/rejects")


def restate_history(log: DataFrame, late: DataFrame, table: str, path: str) -> DataFrame:
    """Work ``late`` rows of the change log into the stored history under ``path``; list the versions they affect.

    ``log`` is the whole log, late rows included.  Only keys with late rows are
    replayed, each from its first late change time on; all other rows are copied
    into the new snapshot as they are.  The stored tables then equal a full
    rebuild.  Nothing before a late row changes, so a run that stopped between
    the two commits can simply be repeated.

    Returns one row per affected version: ``added``, ``removed`` or ``changed``.
    """
    spark, spec = log.sparkSession, history.spec_for(table)
    versions, rejects = (sinks.read_snapshot(spark, f"{path}/{name}") for name in ("versions", "rejects"))
    touched = late_keys(late, spec)
    from_then_on = F.col("logdatetime") >= F.col("since")

    def untouched(stored: DataFrame) -> DataFrame:
        marked = stored.join(touched, "logkey", "left")
        return marked.where(~F.coalesce(from_then_on, F.lit(False))).select(stored.columns)

    with sinks.scratch_folder(spark) as scratch:
        out = replay_late(log, late, versions, rejects, spec, scratch)
        sinks.commit_snapshot(untouched(versions).unionByName(out.versions), f"{path}/versions")
        sinks.commit_snapshot(untouched(rejects).unionByName(out.rejects), f"{path}/rejects")
    key = ["logkey", "logaction", "logdatetime"]
    others = F.struct(*[c for c in versions.columns if c not in key])
    before, after = (
        v.join(touched, "logkey").where(from_then_on).select(*key, others.alias(name))
        for v, name in ((versions, "before"), (sinks.read_snapshot(spark, f"{path}/versions"), "after"))
    )
    effect = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    both = before.join(after, key, "full").where(~F.col("before").eqNullSafe(F.col("after")))
    return both.select("logkey", "logaction", "logdatetime", effect.alias("effect"))


def store_latest(versions: DataFrame, path: str, moment: dt.datetime | None = None) -> None:
    """Replace the table of current rows: each key's whole latest version in ``versions``, a stored version table.

    With ``moment``, the rows as they were then.
    """
    sinks.full_refresh(latest_versions(versions, None if moment is None else constant(moment)), path)


def store_checked_versions(catalog: Catalog, versions_path: str, rejects_path: str) -> None:
    """Check the instrument version rows against the table's constraints, then write valid and invalid rows apart."""
    checked = history.version_table_validation(history.instrument_versions(catalog)).cache()
    sinks.full_refresh(checked.where(F.col("valid")).drop("valid", "problems"), versions_path)
    sinks.full_refresh(checked.where(~F.col("valid")).drop("valid"), rejects_path)
    checked.unpersist()


def store_order_deltas(catalog: Catalog, parsed_path: str, quarantine_path: str) -> None:
    """Parsed order deltas; rows with an unreadable delta also go to the quarantine table with their texts."""
    orders = catalog.read("queued_orders")
    parsed = reasons.order_deltas_parsed(orders)
    sinks.full_refresh(parsed, parsed_path)
    key = ["mqdatetime", "hostname", "orderrefid"]
    bad = reasons.unreadable_deltas(orders)
    sinks.full_refresh(bad.select(*key, "cashledgerdelta", "instledgerdelta", "cash_ok", "qty_ok"), quarantine_path)


def append_orders(batch: DataFrame, table_path: str) -> None:
    """Add a batch of order messages to the stored order table without rewriting its files."""
    sinks.append(batch, table_path)


def merge_by_key(changes: DataFrame, table_path: str, key: Sequence[str], initial: DataFrame | None = None) -> str:
    """Upsert ``changes`` into the snapshot table at ``table_path`` and commit the result atomically.

    The first merge starts from ``initial`` (for example the current market
    map).  Returns the name of the committed snapshot.
    """
    spark = changes.sparkSession
    current = sinks.read_snapshot(spark, table_path) if sinks.has_snapshot(spark, table_path) else initial
    if current is None:
        raise ValueError(f"no snapshot under {table_path} and no initial table given")
    return sinks.commit_snapshot(edits.upsert_by_key(current, changes, key), table_path)
