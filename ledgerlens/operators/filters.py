"""Row filters over any table, taking ordinary Spark columns.

Null handling follows SQL: a condition that is unknown (null) never
qualifies a row, in either the positive or the negated form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import moment

_COMPARE = {
    "=": lambda c, v: c == v,
    "<>": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


def _constant(value) -> Column:
    return moment(value) if isinstance(value, dt.datetime) else F.lit(value)


def compare(column: str, op: str, value) -> Column:
    """``column <op> value``; a null value is an error, not an empty result."""
    if value is None:
        raise ValueError(f"value for {column} {op} must not be null")
    if op not in _COMPARE:
        raise ValueError(f"unknown comparison {op!r}")
    return _COMPARE[op](F.col(column), _constant(value))


def any_of(groups: Sequence[Sequence[Column]]) -> Column:
    """OR of AND groups.  Empty groups are skipped; no groups at all selects every row."""
    ors = None
    for group in groups:
        if not group:
            continue
        conj = group[0]
        for c in group[1:]:
            conj = conj & c
        ors = conj if ors is None else ors | conj
    return ors if ors is not None else F.lit(True)


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true, not those where it is unknown; the scan sees the condition as it is."""
    return df.where(condition)


def like(column: str, pattern: str, negate: bool = False) -> Column:
    """SQL LIKE (``%`` any run, ``_`` one character), case-sensitive, whole value."""
    c = F.col(column).like(pattern)
    return ~c if negate else c


def like_insensitive(column: str, pattern: str) -> Column:
    """LIKE after upper-casing both sides."""
    return F.upper(F.col(column)).like(pattern.upper())


def in_list(column: str, values: Sequence, negate: bool = False) -> Column:
    """Membership; with ``negate`` a null in ``values`` makes the test unknown for every row."""
    c = F.col(column).isin([_constant(v) for v in values])
    return ~c if negate else c


def between(column: str, low, high, negate: bool = False) -> Column:
    """Inclusive range; with ``negate``, non-null values outside it."""
    c = F.col(column).between(_constant(low), _constant(high))
    return ~c if negate else c


def on_dates(column: str, dates: Sequence[dt.date | str]) -> Column:
    """``column`` equal to one of ``dates``, compared as dates; an empty list is an error."""
    if not dates:
        raise ValueError("the list of dates must not be empty")
    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    return F.to_date(F.col(column)).isin(values)


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    c = F.lit(False)
    for name in columns:
        c = c | F.col(name).isNull()
    return c


def lookup_by_key(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``: once per row, however often a key repeats.

    The least and greatest key are found first and go to the scan as a range, so
    that a stored table's files and row groups outside it are skipped.
    """
    ends = keys.agg(*[end(name) for name in key for end in (F.min, F.max)]).first()
    for name, low, high in zip(key, ends[::2], ends[1::2]):
        df = df.where(F.col(name).between(_constant(low), _constant(high)))
    return df.join(keys.select(*key), list(key), "left_semi")


def project(df: DataFrame, with_binary: bool, binary_columns: Sequence[str] = ("timestamp",)) -> DataFrame:
    """All columns, with or without the binary row-version columns."""
    return df if with_binary else df.drop(*binary_columns)


def page(df: DataFrame, order: Sequence[Column], skip: int, take: int) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` in ``order`` with their 1-based position.

    ``order`` must be total (end with every column) so pages are stable.
    Spark plans the ordered offset and limit as a bounded top-k; the
    position is numbered within the page, which holds at most ``take`` rows.
    """
    rows = df.orderBy(*order).offset(skip).limit(take)
    cols = df.columns
    numbered = rows.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    return numbered.select((F.col("_pos") + F.lit(skip)).cast("long").alias("position"), *cols)


def deep_page(df: DataFrame, order: Sequence[Column], skip: int, take: int, ranges: Sequence[Column]) -> DataFrame:
    """``page`` for any depth: rows are counted per range first, and only the ranges that hold the page are sorted.

    ``ranges`` go from coarse to fine, such as a time's day, hour and minute.
    Each must never decrease along ``order``, nulls first.  What one task sorts is
    bounded by the rows of the finest range and the page, not by ``skip``.
    """
    passed = 0
    for part in ranges:
        counts = df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
        end = F.sum("_rows").over(Window.orderBy(F.asc_nulls_first("_part")))
        holding = counts.withColumn("_start", end - F.col("_rows")).where(
            (F.col("_start") < skip - passed + take) & (F.col("_start") + F.col("_rows") > skip - passed))
        found = holding.agg(
            F.min("_start").alias("start"), F.min("_part").alias("low"), F.max("_part").alias("high"),
            F.bool_or(F.col("_part").isNull()).alias("nulls"),
        ).first()
        if found.start is None:  # the page lies behind the last row
            return df.limit(0).select(F.lit(None).cast("long").alias("position"), *df.columns)
        within = F.lit(False) if found.low is None else part.between(_constant(found.low), _constant(found.high))
        df = df.where(within | part.isNull() if found.nulls else within)
        passed += found.start
    rest = page(df, order, skip - passed, take)
    return rest.withColumn("position", F.col("position") + F.lit(passed).cast("long"))


def count_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Row count and the count of rows meeting ``condition`` (unknown not counted)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(condition, F.lit(False))).alias("filtered"),
    )
