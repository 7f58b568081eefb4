"""Typed reading of text values: decimals, integers, booleans and mixed-format dates.

Each reader returns null when the text cannot be read, so callers can mark
failures without an exception stopping the job (ANSI mode stays on).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import DEC

# A plain decimal literal: optional sign, digits with at most one point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A signed decimal without exponent, as order deltas are written.
SIGNED_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# English month names, full and abbreviated, with their numbers.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7,
    "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Accepted date layouts, tried in this order; each matches a prefix of the text.
# "MMM d yyyy h:mm a" (month name short or full), "d MMM yyyy" (short or full),
# "yyyy-M-d", "yyyy/M/d", "d/M/yyyy".  Years have four digits.
_MONTH_DAY_YEAR_TIME = r"^([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])"
_DAY_MONTH_YEAR = r"^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})(?![0-9])"
_ISO_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])"
_ISO_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?![0-9])"
_DAY_FIRST_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])"


def _month_number(name: Column) -> Column:
    mapping = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.lower(name))


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int(text: Column) -> Column:
    return F.when(text != "", text).cast("int")


def _ymd(y: Column, m: Column, d: Column, hh: Column | None = None, mi: Column | None = None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        years=y, months=m, days=d,
        hours=hh if hh is not None else zero,
        mins=mi if mi is not None else zero,
        secs=F.lit(0).cast("decimal(16,6)"),
    )


def parse_mixed_date(c: Column | str) -> Column:
    """Read a date or date-time text written in one of the change log's layouts.

    Runs of white space collapse to one blank and a blank is put between a
    time and its AM/PM marker, then each layout is tried in turn on the start
    of the text.  A valid date followed by more text keeps the date
    (``2025-08-20 13:14:15`` gives midnight of 2025-08-20).  Calendar checks are
    strict, so ``31/02/2025`` and two-digit years give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, r"\s+", " ")
    s = F.regexp_replace(s, r"([0-9])([AaPp][Mm])", "$1 $2")

    p = _MONTH_DAY_YEAR_TIME
    hour12 = _int(_group(s, p, 4))
    pm = F.upper(_group(s, p, 6)) == "PM"
    hour24 = F.when((hour12 >= 0) & (hour12 <= 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    minute = _int(_group(s, p, 5))
    with_time = F.when(
        F.regexp_like(s, F.lit(p)) & (minute <= 59),
        _ymd(_int(_group(s, p, 3)), _month_number(_group(s, p, 1)), _int(_group(s, p, 2)), hour24, minute),
    )

    p = _DAY_MONTH_YEAR
    day_month_year = F.when(
        F.regexp_like(s, F.lit(p)),
        _ymd(_int(_group(s, p, 3)), _month_number(_group(s, p, 2)), _int(_group(s, p, 1))),
    )
    p = _ISO_DASH
    iso_dash = F.when(
        F.regexp_like(s, F.lit(p)), _ymd(_int(_group(s, p, 1)), _int(_group(s, p, 2)), _int(_group(s, p, 3)))
    )
    p = _ISO_SLASH
    iso_slash = F.when(
        F.regexp_like(s, F.lit(p)), _ymd(_int(_group(s, p, 1)), _int(_group(s, p, 2)), _int(_group(s, p, 3)))
    )
    p = _DAY_FIRST_SLASH
    day_first = F.when(
        F.regexp_like(s, F.lit(p)), _ymd(_int(_group(s, p, 3)), _int(_group(s, p, 2)), _int(_group(s, p, 1)))
    )
    return F.coalesce(with_time, day_month_year, iso_dash, iso_slash, day_first)


def decimal_text(c: Column | str, dtype: T.DecimalType = DEC) -> Column:
    """Read plain decimal text (exponent allowed), rounded half up to the type's scale."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.regexp_like(col, F.lit(DECIMAL_TEXT)), col.try_cast(dtype))


def signed_decimal_text(c: Column | str, dtype: T.DecimalType = DEC) -> Column:
    """Read an optionally signed decimal without exponent, such as an order delta."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.regexp_like(col, F.lit(SIGNED_DECIMAL_TEXT)), col.try_cast(dtype))


def integer_text(c: Column | str, dtype: T.DataType = T.IntegerType()) -> Column:
    """Read a whole number; fractions, exponents and out-of-range values give null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.regexp_like(col, F.lit(INTEGER_TEXT)), col.try_cast(dtype))


def boolean_text(c: Column | str) -> Column:
    """Only ``true``, in any case, is true; every other non-null text is false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col) == "true"


def read_as(c: Column | str, dtype: T.DataType) -> Column:
    """Read text as ``dtype`` with the rules above; null when it cannot be read."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DecimalType):
        return decimal_text(col, dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return integer_text(col, dtype)
    if isinstance(dtype, T.DoubleType):
        return F.when(F.regexp_like(col, F.lit(DECIMAL_TEXT)), col.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return boolean_text(col)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_mixed_date(col)
    if isinstance(dtype, T.TimestampType):
        return parse_mixed_date(col).cast(T.TimestampType())
    if isinstance(dtype, T.DateType):
        return F.to_date(parse_mixed_date(col))
    raise TypeError(f"no text reader for {dtype.simpleString()}")


def day_of(ts: Column | str) -> Column:
    """The timestamp at 00:00 of its own date, without any zone conversion."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col).cast(T.TimestampNTZType())


def moment(value: dt.datetime | str) -> Column:
    """A zone-free timestamp constant.

    It travels as text: a Python ``datetime`` handed to Spark as it is would
    be read in the time zone of the machine that builds the plan.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
