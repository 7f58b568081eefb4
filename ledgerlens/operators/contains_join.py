"""Totals over rows whose text *contains* a code, written as an equi-join.

A bare ``contains`` join condition plans as a nested-loop join (codes times
rows).  Here each text is exploded into its distinct substrings whose
lengths occur among the codes; the substrings are then aggregated and
equi-joined to the codes.  The set of code lengths is a scalar subquery over
the codes, so it is computed inside the job and its size is bounded by the
longest code; no nested-loop join and no driver round trip is needed.

Because the substrings of one text are made distinct, a text that contains a
code twice (``1212`` for ``12``) still counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_substrings(text: Column, lengths: Column) -> Column:
    """Distinct substrings of ``text`` whose length is one of ``lengths`` (an array of ints)."""
    n = F.length(text)
    fitting = F.filter(lengths, lambda k: k <= n)
    per_length = F.transform(
        fitting,
        lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda pos: F.substring(text, pos, k)),
    )
    return F.array_distinct(F.flatten(per_length))


def contains_totals(
    rows: DataFrame,
    text: str,
    amounts: Sequence[str],
    codes: DataFrame,
    code: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amounts`` of ``rows`` per code of ``codes`` contained in ``rows[text]``.

    ``extra_keys`` are carried from ``rows`` into the grouping (for example an
    instrument).  The comparison is literal and case-sensitive.  Returns one
    row per (code, extra keys) where the code is in ``codes`` and some text
    contains it.
    """
    keys = list(extra_keys)
    # Pre-aggregate by text first: many rows share one text (a sub-account).
    by_text = rows.where(F.col(text).isNotNull()).groupBy(text, *keys).agg(
        *[F.sum(a).alias(a) for a in amounts]
    )
    wanted = codes.select(F.col(code).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    lengths = wanted.select(F.collect_set(F.length("_code"))).scalar()
    # The subquery is projected as a column first: higher-order functions cannot hold one.
    exploded = by_text.withColumn("_lengths", lengths).select(
        F.explode(distinct_substrings(F.col(text), F.col("_lengths"))).alias("_code"), *keys, *amounts
    )
    per_code = exploded.groupBy("_code", *keys).agg(*[F.sum(a).alias(a) for a in amounts])
    return per_code.join(wanted, "_code", "left_semi").withColumnRenamed("_code", code)
