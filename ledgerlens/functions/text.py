"""Column expressions for cleaning text keys and codes.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by trimming: every code point at or below U+0020
# (blank, tab, newline and the other control characters).
_TRIM_CHARS = "".join(chr(i) for i in range(0x21))

# Legacy currency codes and the ISO codes that replace them.
CURRENCY_ALIASES = {"RMB": "CNY", "YEN": "JPY"}

# Account type codes and the account numbers they encode.
ACCOUNT_TYPE_CODES = {"CASH": 1, "MRGN": 2, "DVP": 3, "SBL": 4, "SBLLender": 5}

# Separators between words of a logged column name: underscore, hyphen, white space.
_NAME_SEPARATORS = r"[_\-\s]+"


def trim_ascii(c: Column | str) -> Column:
    """Strip characters at or below U+0020 from both ends; inner ones and non-ASCII blanks stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(_TRIM_CHARS))


def trim_strings(df: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Trim every string column of ``df`` (or those in ``only``), keeping column order."""
    wanted = set(only) if only is not None else None
    return df.select(
        *[
            trim_ascii(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) and (wanted is None or f.name in wanted)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def alias_currency(c: Column | str) -> Column:
    """Rewrite legacy currency codes to ISO codes; exact, case-sensitive, untrimmed."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for legacy, iso in CURRENCY_ALIASES.items():
        out = (F.when(col == legacy, F.lit(iso)) if out is None else out.when(col == legacy, F.lit(iso)))
    return out.otherwise(col)


def encode_account_type(c: Column | str) -> Column:
    """Account number of an account type code; any other value or null gives null."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for code, num in ACCOUNT_TYPE_CODES.items():
        out = F.when(col == code, F.lit(num)) if out is None else out.when(col == code, F.lit(num))
    return out.cast("int")


def lower_camel_case(c: Column | str) -> Column:
    """Split on ``_``, ``-`` and white space and join as lower camel case.

    The first part is lower-cased whole and every later part gets an upper-case
    first letter, so ``LotSize`` gives ``lotsize`` and ``Lot_Size`` gives
    ``lotSize``.  A leading separator leaves an empty first part, which makes
    the first word a later part: ``_lot`` gives ``Lot``.
    """
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(col, _NAME_SEPARATORS, -1)
    words = F.transform(
        parts,
        lambda p, i: F.when(i == 0, F.lower(p)).otherwise(
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ),
    )
    return F.array_join(words, "")


def upper_camel_case(c: Column | str) -> Column:
    """Lower camel case with the first letter upper-cased."""
    name = lower_camel_case(c)
    return F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 1 << 30))
