"""Replay a cell-level change log into full-row version history.

The log holds one row per changed cell: key, column name, new value, change
time and action.  ``replay`` rebuilds, for one logged table and a version
row schema, one typed full row per accepted change set, plus the change sets
it had to reject.

Rules:

* a *change set* is (key, action, change time); only INSERT and UPDATE count;
* within a change set each column takes its non-null value with the least
  sequence number, cast to the column type; a value that cannot be cast
  rejects the whole change set (``bad_value``);
* per key, in time order with INSERT first at equal times, an INSERT starts
  from an all-null row and an UPDATE starts from the last accepted version
  and sets only its own columns; a column is never set back to null;
* an UPDATE with no earlier INSERT is an ``orphan_update``; an UPDATE whose
  latest earlier INSERT was rejected is a ``failed_base``.  ``bad_value``
  wins over both.  Rejected change sets contribute nothing.

Carrying values forward is an ordered scan per key, and one key can hold a
large share of the log.  The cells are therefore put in order of key and time
over all tasks, wherever a task's share of a key begins or ends, and are only
then made into rows: each task carries values forward over its own cells, in
Arrow batches.  What a key was at the end of one task is one row; changes at the
start of the next task inherit it by a join.  Only cells are shuffled, never
whole version rows, and no key's history is gathered into one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import lower_camel_case, trim_strings
from ledgerlens.functions.values import day_of, moment, read_as
from ledgerlens.schemas import STAMP_COLUMNS
from ledgerlens.session import state_path

INSERT, UPDATE = "INSERT", "UPDATE"
BAD_VALUE, ORPHAN_UPDATE, FAILED_BASE = "bad_value", "orphan_update", "failed_base"
CHANGE_SET = ("logkey", "logaction", "logdatetime")


@dataclass
class ReplaySpec:
    """One replayed table: the logged table name, its version schema and the scan chunk.

    ``chunk`` is the stretch of a key's time that one task always takes whole
    (``day`` or ``hour``): finer chunks spread a busy key over more tasks.

    ``key`` names the log column that holds a row's key, or several: ``logkey``
    is then a struct of them, and one code in two markets has two histories.
    """

    table: str
    schema: T.StructType
    key: str | tuple[str, ...] = "tablekey1"
    chunk: str = "day"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@dataclass
class Replayed:
    """Outputs of a replay: accepted versions and rejected change sets."""

    versions: DataFrame
    rejects: DataFrame
    change_sets: DataFrame


def log_cells(log: DataFrame, key: str | tuple[str, ...] = "tablekey1") -> DataFrame:
    """Trimmed log cells with a non-empty key and the column name in lower camel case.

    Of several key columns the first must not be empty; in the others, null is an empty text.
    """
    trimmed = trim_strings(log.drop("timestamp") if "timestamp" in log.columns else log)
    first, *others = [key] if isinstance(key, str) else key
    logkey = F.struct(first, *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in others]) if others else F.col(first)
    return trimmed.where(F.col(first) != "").withColumn("logkey", logkey).withColumn("column", lower_camel_case("logcolumn"))


def cell_column(name: str) -> str:
    """Name of a pivoted column: stamp columns get a prefix so they never clash with the change-set key."""
    return f"_cell_{name}" if name in STAMP_COLUMNS else name


def pivot_change_sets(cells: DataFrame, spec: ReplaySpec) -> DataFrame:
    """One row per change set with each column's chosen text value (no casting, no carrying).

    The value is the non-null text with the least sequence number among the
    change set's cells of that column; columns no cell names stay null.  The
    host and user come from the change set's least-sequence row.
    """
    picks = [
        F.expr(
            f"min_by(aftervalue, CASE WHEN `column` = '{c}' AND aftervalue IS NOT NULL THEN seqno END)"
            f" AS `{cell_column(c)}`"
        )
        for c in spec.columns
    ]
    return cells.groupBy(*CHANGE_SET).agg(
        F.min("seqno").alias("first_seqno"),
        F.min_by(F.struct("loghostname", "logusername"), F.col("seqno")).alias("_stamp"),
        *picks,
    )


def _kinds(schema: T.StructType) -> list[T.DataType]:
    kinds: list[T.DataType] = []
    for f in schema.fields:
        if f.dataType not in kinds:
            kinds.append(f.dataType)
    return kinds


def typed_cells(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every cell's text once, to the type of the column it names.

    Adds one value slot per distinct column type (``_v0``, ``_v1``...), the
    column's slot number ``_kind`` (null for names outside ``schema``) and
    ``_ok``, false when a non-null text fails its cast.  Casting per cell
    keeps the expressions small however wide the version row is.
    """
    kinds = _kinds(schema)
    slot = F.try_element_at(
        F.create_map(*[x for f in schema.fields for x in (F.lit(f.name), F.lit(kinds.index(f.dataType)))]),
        F.col("column"),
    )
    out = cells.withColumn("_kind", slot)
    ok = F.lit(None).cast("boolean")
    for i, t in enumerate(kinds):
        out = out.withColumn(f"_v{i}", F.when(F.col("_kind") == i, read_as(F.col("aftervalue"), t)))
        good = F.lit(True) if isinstance(t, T.StringType) else F.col(f"_v{i}").isNotNull() | F.col("aftervalue").isNull()
        ok = F.when(F.col("_kind") == i, good).otherwise(ok)
    return out.withColumn("_ok", ok)


def _chunk_of(ts: Column, chunk: str) -> Column:
    if chunk == "day":
        return F.to_date(ts)
    if chunk == "hour":
        return F.date_trunc("hour", ts)
    raise ValueError(f"chunk must be 'day' or 'hour', got {chunk!r}")


def _carrying(
    names: list[str], kinds: list[int], carried: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a task's typed cells, in order of key, time, action and sequence number, into one row per change set.

    ``names`` are the version columns and ``kinds`` the slots that hold their
    values.  Besides the ``carried`` values a row has ``bad``, whether a chosen
    text failed its cast, and ``_base``, whether the key's latest INSERT in this
    task was accepted (null: no INSERT yet).  The task's last change set is
    marked ``_last``.
    """
    places = {n: i for i, n in enumerate(names)}

    def starts(columns: list[pa.Array]) -> np.ndarray:
        """Rows that differ from the row before them in any of ``columns``; nulls are equal."""
        new = np.zeros(len(columns[0]), bool)
        new[:1] = True
        for c in columns:
            if pa.types.is_struct(c.type):
                new |= starts(c.flatten())
            else:
                codes = c.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
                new[1:] |= codes[1:] != codes[:-1]
        return new

    def rows(cells: pa.RecordBatch, before: dict | None, last: bool) -> tuple[pa.RecordBatch, dict]:
        begins = starts([cells.column(c) for c in ("logkey", "logaction", "logdatetime")])
        first = np.flatnonzero(begins)
        at, n = np.arange(len(first)), len(first)
        head = cells.select(["logkey", "logaction", "logdatetime", "loghostname", "logusername"]).take(pa.array(first))
        new_key = starts([head.column("logkey")])
        new_key[0] = before is None or before["key"] != head.column("logkey")[0].as_py()
        insert = pc.equal(head.column("logaction"), "INSERT").to_numpy(zero_copy_only=False)

        # The first cell of each column and change set counts.
        column = cells.column("column").dictionary_encode(null_encoding="encode")
        place = np.array([places.get(c, -1) for c in column.dictionary.to_pylist()])[column.indices.to_numpy(zero_copy_only=False)]
        named = np.flatnonzero(place >= 0)
        of_set = np.cumsum(begins) - 1
        chosen = named[np.unique(of_set[named] * len(names) + place[named], return_index=True)[1]]
        fails = ~pc.fill_null(cells.column("_ok"), True).to_numpy(zero_copy_only=False)
        bad = np.zeros(n, bool)
        bad[of_set[chosen[fails[chosen]]]] = True
        chosen = chosen[~bad[of_set[chosen]]]

        # -1 stands for what was before these cells.
        key_from = np.maximum.accumulate(np.where(new_key, at, -1))
        row_from = np.maximum.accumulate(np.where(new_key | insert, at, -1))
        inserted = np.maximum.accumulate(np.where(insert, at, -1))
        here = (inserted >= 0) & (inserted >= key_from)
        earlier = None if before is None else before["base"]
        base = np.where(here, ~bad[inserted], bool(earlier))
        no_base = ~here & ((key_from >= 0) | (earlier is None))

        values = {}
        for name in carried:
            mine = chosen[place[chosen] == places[name]]
            slot = cells.column(f"_v{kinds[places[name]]}")
            source = np.full(n, -1)
            source[of_set[mine]] = mine
            latest = np.maximum.accumulate(np.where(source >= 0, at, -1))
            known = (latest >= 0) & (latest >= row_from)
            take, none = source[latest], ~known
            if before is not None and row_from[0] < 0:
                slot = pa.concat_arrays([slot, before["values"][name]])
                take, none = np.where(known, take, len(cells)), none & (row_from >= 0)
            values[name] = slot.take(pa.array(take, mask=none))
        out = {c: head.column(c) for c in head.schema.names} | {
            "bad": pa.array(bad), "_base": pa.array(base, mask=no_base), "_part": pa.array(np.full(n, TaskContext.get().partitionId(), np.int32)),
            "_last": pa.array(np.full(n, last))} | values
        end = {"key": head.column("logkey")[n - 1].as_py(), "base": out["_base"][n - 1].as_py(),
               "values": {c: pa.concat_arrays([v.slice(n - 1)]) for c, v in values.items()}}
        return pa.RecordBatch.from_pydict(out), end

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rest = None, None
        for batch in batches:
            if not len(batch):
                continue
            cells = batch if rest is None else pa.concat_batches([rest, batch])
            # The last change set may go on in the next batch.
            whole = int(np.flatnonzero(starts([cells.column(c) for c in ("logkey", "logaction", "logdatetime")]))[-1])
            if whole:
                out, before = rows(cells.slice(0, whole), before, False)
                yield out
            rest = cells.slice(whole)
        if rest is not None:
            yield rows(rest, before, True)[0]

    return carry


def _scan(
    cells: DataFrame, spec: ReplaySpec, scratch: str | None, carry: Sequence[str] | None = None, base: DataFrame | None = None
) -> DataFrame:
    """Every change set with its error, if any, and its carried values; see the module docstring.

    ``carry`` names the columns whose values are kept, by default all of them;
    every column is checked either way.  ``base`` holds what keys were before the
    first of ``cells``: whether their latest INSERT was accepted (``_accepted``)
    and their values, named ``_was_<column>``.
    """
    spark, fields = cells.sparkSession, spec.schema.fields
    carried = [f for f in fields if f.name not in STAMP_COLUMNS and (carry is None or f.name in carry)]
    names, kinds = [f.name for f in carried], _kinds(spec.schema)
    rank = F.when(F.col("logaction") == INSERT, 0).otherwise(1)
    in_order = (
        cells.select(*CHANGE_SET, "seqno", "loghostname", "logusername", "column", "aftervalue")
        .repartitionByRange("logkey", _chunk_of(F.col("logdatetime"), spec.chunk))
        .sortWithinPartitions("logkey", "logdatetime", rank, "seqno")
    )
    typed = typed_cells(in_order, spec.schema).select(
        *CHANGE_SET, "loghostname", "logusername", F.when(F.col("aftervalue").isNotNull(), F.col("column")).alias("column"), "_ok",
        *[f"_v{i}" for i in range(len(kinds))])
    flags = [T.StructField("bad", T.BooleanType()), T.StructField("_base", T.BooleanType()), T.StructField("_part", T.IntegerType()),
             T.StructField("_last", T.BooleanType())]
    schema = T.StructType([*typed.select(*CHANGE_SET, "loghostname", "logusername").schema.fields, *flags, *carried])
    step = _carrying(spec.columns, [kinds.index(f.dataType) for f in fields], names)
    # Stored, because another run of the sort may end its tasks at other places.
    path = scratch or state_path(spark, f"replay-{uuid.uuid4().hex}")
    typed.mapInArrow(step, schema).write.parquet(path)
    local = spark.read.schema(schema).parquet(path)

    # What keys were at the end of each task, one row per task.
    upto = "PARTITION BY logkey ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    ends = local.where("_last").withColumn("_epoch", F.expr(f"count(_base) OVER ({upto})"))
    ends = ends.select(
        F.col("logkey").alias("_key"), F.col("_part").alias("_after"),
        F.expr("lead(_part) OVER (PARTITION BY logkey ORDER BY _part)").alias("_upto"),
        F.expr(f"last(_base, true) OVER ({upto})").alias("_accepted"),
        *[F.expr(f"last(`{c}`, true) OVER ({upto.replace('logkey', 'logkey, _epoch', 1)}) AS `_was_{c}`") for c in names],
    )

    def inheriting(rows: DataFrame, earlier: DataFrame, on: Column) -> DataFrame:
        """Rows without an INSERT so far start from what their key was ``earlier``."""
        values = [F.expr(f"CASE WHEN _base IS NULL THEN coalesce(`{c}`, `_was_{c}`) ELSE `{c}` END AS `{c}`") for c in names]
        others = [c for c in rows.columns if c not in (*names, "_base")]
        return rows.join(earlier, on, "left").select(*others, F.coalesce("_base", "_accepted").alias("_base"), *values)

    next_task = F.expr("logkey = _key AND _part > _after AND (_upto IS NULL OR _part <= _upto)")
    begun = inheriting(local.where("_base IS NULL"), F.broadcast(ends), next_task)
    if base is not None:
        begun = inheriting(begun, base.withColumnRenamed("logkey", "_key"), F.expr("logkey = _key"))
    is_upd = F.col("logaction") == UPDATE
    error = (
        F.when(F.col("bad"), F.lit(BAD_VALUE))
        .when(is_upd & F.col("_base").isNull(), F.lit(ORPHAN_UPDATE))
        .when(is_upd & ~F.col("_base"), F.lit(FAILED_BASE))
    )
    return local.where("_base IS NOT NULL").unionByName(begun).select(
        *CHANGE_SET, "loghostname", "logusername", error.alias("error"), *names)


def _cells(log: DataFrame, spec: ReplaySpec) -> DataFrame:
    return log_cells(log.where((F.col("logtable") == spec.table) & F.col("logaction").isin(INSERT, UPDATE)), spec.key)


def _rejects(settled: DataFrame, spec: ReplaySpec) -> DataFrame:
    return settled.where(F.col("error").isNotNull()).select(
        F.lit(spec.table).alias("logtable"), F.col("logaction").alias("phase"), "logkey", "logdatetime", "error"
    )


def rejected_change_sets(log: DataFrame, spec: ReplaySpec) -> DataFrame:
    """Only the rejects of a replay; no column values are carried or stored."""
    return _rejects(_scan(_cells(log, spec), spec, None, carry=()), spec)


def replay(log: DataFrame, spec: ReplaySpec, scratch: str | None = None, carry: Sequence[str] | None = None) -> Replayed:
    """Rebuild versions of ``spec.table`` from ``log``; see the module docstring for the rules.

    With ``carry``, versions hold only these columns beside their key and stamp;
    an unreadable value in any other column still rejects its change set.

    ``scratch`` names a new folder for the rows that tasks carried forward, in place
    of one in the session's checkpoint folder; the caller may remove it once the
    results are stored.
    """
    return _replayed(_scan(_cells(log, spec), spec, scratch, carry), spec, carry)


def _replayed(settled: DataFrame, spec: ReplaySpec, carry: Sequence[str] | None = None) -> Replayed:
    stamps = {
        "date": day_of(F.col("logdatetime")),
        "logdatetime": F.col("logdatetime"),
        "loghostname": F.col("loghostname"),
        "logusername": F.col("logusername"),
    }
    version_cols = [
        stamps[f.name].cast(f.dataType).alias(f.name) if f.name in stamps
        else F.expr(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`")
        for f in spec.schema.fields if carry is None or f.name in stamps or f.name in carry
    ]
    versions = settled.where(F.col("error").isNull()).select("logkey", "logaction", *version_cols)
    return Replayed(versions=versions, rejects=_rejects(settled, spec), change_sets=settled)


def late_keys(late: DataFrame, spec: ReplaySpec) -> DataFrame:
    """``(logkey, since)``: the keys that late log rows touch, and the earliest change time among these rows."""
    return _cells(late, spec).groupBy("logkey").agg(F.min("logdatetime").alias("since"))


def replay_late(
    log: DataFrame, late: DataFrame, versions: DataFrame, rejects: DataFrame, spec: ReplaySpec, scratch: str | None = None
) -> Replayed:
    """What late rows make of the keys they touch, from their earliest change time on.

    ``log`` includes the ``late`` rows; ``versions`` and ``rejects`` are the whole
    results of an earlier replay.  Nothing before a key's first late row can
    change, so each key starts from its stored version of that time, and only
    its later change sets are read again.  The result takes the place of all
    stored rows of these keys at or after that time.
    """
    touched = late_keys(late, spec)
    first = touched.agg(F.min("since")).first()[0]  # a constant, so that the scan skips older files
    recent = log.where(F.lit(False) if first is None else F.col("logdatetime") >= moment(first))
    cells = _cells(recent, spec).join(touched, "logkey").where(F.col("logdatetime") >= F.col("since"))

    before = versions.join(touched, "logkey").where(F.col("logdatetime") < F.col("since"))
    refused = rejects.join(touched, "logkey").where((F.col("logdatetime") < F.col("since")) & (F.col("phase") == INSERT))
    inserts = before.where(F.col("logaction") == INSERT).select("logkey", "logdatetime", F.lit(True).alias("ok")).unionByName(
        refused.select("logkey", "logdatetime", F.lit(False).alias("ok")))
    values = latest_versions(before).select(
        "logkey", *[F.col(c).alias(f"_was_{c}") for c in spec.columns if c not in STAMP_COLUMNS])
    base = inserts.groupBy("logkey").agg(F.max_by("ok", "logdatetime").alias("_accepted")).join(values, "logkey", "left")
    return _replayed(_scan(cells, spec, scratch, base=base), spec)


def latest_versions(versions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each key's latest version (UPDATE after INSERT at equal times), optionally at or before ``as_of``.

    The latest (time, action) of each key is found first with a hash
    aggregate on one long per row, which collapses a busy key map-side; the
    chosen versions are then picked out with a join on (key, time, action),
    which spreads even a very busy key's versions over many tasks.
    """
    v = versions if as_of is None else versions.where(F.col("logdatetime") <= as_of)
    # Microseconds since a zone-free epoch, doubled, plus 1 for an UPDATE: one long orders (time, action).
    epoch = moment("1970-01-01")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("logdatetime"))
    order = micros * 2 + F.when(F.col("logaction") == INSERT, 0).otherwise(1)
    latest = v.groupBy("logkey").agg(F.max(order).alias("_latest"))
    chosen = latest.select(
        "logkey",
        F.timestamp_add("MICROSECOND", F.floor(F.col("_latest") / 2), epoch).alias("logdatetime"),
        F.when(F.col("_latest") % 2 == 0, F.lit(INSERT)).otherwise(F.lit(UPDATE)).alias("logaction"),
    )
    return v.join(chosen, ["logkey", "logdatetime", "logaction"], "left_semi").select(*v.columns)
