"""A plain-Python statement of the version-history rules, used to check the Spark replay.

It walks each key's change sets one by one in time order, exactly as the
rules read, with Python's own parsers for numbers and dates.  It is only
meant for the few thousand rows of a test.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import types as T

_TRIM = "".join(chr(i) for i in range(0x21))
STAMPS = ("date", "logdatetime", "loghostname", "logusername")


def trim(v):
    return v.strip(_TRIM) if isinstance(v, str) else v


def camel(name: str | None) -> str | None:
    if name is None:
        return None
    parts = re.split(r"[_\-\s]+", name, flags=re.ASCII)
    return "".join(p.lower() if i == 0 else p[:1].upper() + p[1:].lower() for i, p in enumerate(parts))


_FORMATS = ("%b %d %Y %I:%M %p", "%B %d %Y %I:%M %p", "%d %b %Y", "%d %B %Y", "%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y")


def parse_date(text: str | None):
    """The first layout that reads a prefix of the text ending before a digit."""
    if text is None:
        return None
    s = re.sub(r"\s+", " ", text, flags=re.ASCII)
    s = re.sub(r"([0-9])([AaPp][Mm])", r"\1 \2", s)
    for fmt in _FORMATS:
        for end in range(len(s), 0, -1):
            if end < len(s) and s[end].isdigit():
                continue
            try:
                return dt.datetime.strptime(s[:end], fmt)
            except ValueError:
                continue
    return None


_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INTEGER = re.compile(r"[+-]?[0-9]+")


def read_value(text: str | None, dtype: T.DataType):
    """(value, ok) for a trimmed text read as ``dtype``."""
    if text is None:
        return None, True
    if isinstance(dtype, T.StringType):
        return text, True
    if isinstance(dtype, T.DecimalType):
        if not _DECIMAL.fullmatch(text):
            return None, False
        try:
            q = Decimal(text).quantize(Decimal(1).scaleb(-dtype.scale), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        if len(q.as_tuple().digits) > dtype.precision and q != 0:
            return None, False
        return q, True
    if isinstance(dtype, T.IntegerType):
        if not _INTEGER.fullmatch(text) or not -(2 ** 31) <= int(text) < 2 ** 31:
            return None, False
        return int(text), True
    if isinstance(dtype, T.TimestampNTZType):
        v = parse_date(text)
        return v, v is not None
    if isinstance(dtype, T.BooleanType):
        return text.lower() == "true", True
    raise TypeError(dtype)


def replay_reference(rows: list[dict], table: str, schema: T.StructType):
    """(versions, rejects) as lists of tuples: versions are (logkey, logaction, *schema fields)."""
    fields = {f.name: f.dataType for f in schema.fields}
    sets: dict[tuple, list[dict]] = defaultdict(list)
    for raw in rows:
        if raw["logtable"] != table or raw["logaction"] not in ("INSERT", "UPDATE"):
            continue
        r = {k: trim(v) for k, v in raw.items()}
        if not r["tablekey1"]:
            continue
        r["column"] = camel(r["logcolumn"])
        sets[(r["tablekey1"], r["logaction"], r["logdatetime"])].append(r)

    by_key: dict[str, list] = defaultdict(list)
    for (key, action, when), cells in sets.items():
        cells.sort(key=lambda c: c["seqno"])
        values, bad = {}, False
        for name, dtype in fields.items():
            first = next((c for c in cells if c["column"] == name and c["aftervalue"] is not None), None)
            if first is None:
                continue
            v, ok = read_value(first["aftervalue"], dtype)
            bad = bad or not ok
            values[name] = v
        by_key[key].append((when, 0 if action == "INSERT" else 1, action, values, bad, cells[0]))

    versions, rejects = [], []
    for key, changes in by_key.items():
        changes.sort(key=lambda c: (c[0], c[1]))
        state, seen_insert, insert_ok = None, False, None
        for when, _, action, values, bad, first in changes:
            error = None
            if bad:
                error = "bad_value"
            elif action == "UPDATE" and not seen_insert:
                error = "orphan_update"
            elif action == "UPDATE" and not insert_ok:
                error = "failed_base"
            if action == "INSERT":
                seen_insert, insert_ok = True, not bad
            if error:
                rejects.append((table, action, key, when, error))
                continue
            base = {n: None for n in fields} if action == "INSERT" else dict(state)
            base.update({n: v for n, v in values.items() if v is not None})
            state = base
            row = dict(base)
            row.update(
                date=dt.datetime.combine(when.date(), dt.time()), logdatetime=when,
                loghostname=first["loghostname"], logusername=first["logusername"],
            )
            versions.append((key, action, *[row[n] for n in fields]))
    return versions, rejects
