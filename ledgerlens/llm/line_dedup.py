"""Repeated runs of lines, found in a suffix array over line ids that is sorted by prefix doubling.

Every line is an id, every document a sequence of ids, and every line the
start of a suffix.  Suffixes are first ranked by one line, then by two, four
and so on: the rank by 2n lines is the rank of the pair (rank by n lines here,
rank by n lines n lines further on).  Suffixes of equal rank at depth ``run``
form one interval whose longest common prefix is at least ``run`` lines.
Sorting stops there, because deeper order does not change which lines repeat:
overlapping intervals join into maximal repeated runs.  A line too long to
repeat by chance needs no neighbour: its interval counts at a depth of one.  In
each interval the first suffix, by document id and position, stays; the lines
that the others share with it go.

Only suffixes that still repeat take part in the next round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import saved, split_join

RUN = 2          # lines that must repeat together, unless they are long
LONG_WORDS = 8   # a line of so many words is long,
LONG_BYTES = 32  # and so is one with so many bytes of letters and digits, as in text without spaces


def _is_long(line: str) -> Column:
    """Whether a line says too much to repeat by chance; rules and other lines without letters never do."""
    words = F.col(line).rlike(rf"^[^\p{{L}}\p{{M}}\p{{N}}]*+(?:\S++\s++){{{LONG_WORDS - 1}}}\S")
    return words | (F.octet_length(F.regexp_replace(line, r"[^\p{L}\p{M}\p{N}]+", "")) >= LONG_BYTES)


def _ranked(suffixes: DataFrame, *key: str) -> DataFrame:
    """Suffixes whose ``key`` occurs more than once, with its rank in key order."""
    ranks = suffixes.groupBy(*key).count().where("count > 1").orderBy(*key).select(
        *key, F.monotonically_increasing_id().alias("new")
    )
    return saved(suffixes.join(ranks, list(key)).select("doc_id", "version", "place", "long", F.col("new").alias("rank")))


def _further(suffixes: DataFrame, lines: int) -> DataFrame:
    """Adds ``next``, the rank ``lines`` further on; suffixes without one do not repeat at that depth."""
    at = f"RANGE BETWEEN {lines} FOLLOWING AND {lines} FOLLOWING"
    return suffixes.withColumn(
        "next", F.expr(f"max(rank) OVER (PARTITION BY doc_id, version ORDER BY place {at})")
    ).where("next IS NOT NULL")


def repeated_suffixes(lines: DataFrame, run: int = RUN) -> DataFrame:
    """Suffixes ``(doc_id, version, place, shared, rank)`` that share their first ``shared`` lines with another one of equal rank.

    ``shared`` is ``run``, and also 1 for long lines.  ``lines`` has ``doc_id,
    version, place``, whether the line is ``long``, and its two-part id ``a, b``.
    """
    now, depth = _ranked(lines, "a", "b"), 1
    alone = now.where("long" if run > 1 else "false")
    while depth < run:
        step = min(depth, run - depth)  # the last step may overlap
        now, depth = _ranked(_further(now, step), "rank", "next"), depth + step
    return now.withColumn("shared", F.lit(run)).unionByName(alone.withColumn("shared", F.lit(1)))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long"))
def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), places):
        lines = [] if text is None else text.split("\n")
        if gone.is_valid:
            drop = np.zeros(len(lines), bool)
            drop[gone.values.to_numpy()] = True
            text = "\n".join(line for line, d in zip(lines, drop) if not d)
        out.append({"text": text, "n_lines": len(lines)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64())]))


def without_repeated_lines(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_lines, removed`` (line numbers from 0) and ``text`` (what is left).

    A line goes when it stands in a run of ``run`` lines that occurs earlier, or
    when it is long and occurs earlier by itself.
    Lines end at line feeds; blank lines are lines like any other.  Null texts
    stay null and have no lines.  Rows that repeat both id and text get the
    same answer.  An empty table gives an empty result; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    lines = rows.where("text IS NOT NULL").select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).select(
        "doc_id", "version", "place", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), _is_long("line").alias("long")
    )
    found = repeated_suffixes(lines, run)
    first = found.groupBy("shared", "rank").agg(F.min(F.struct("doc_id", "version", "place")).alias("first"))
    later = split_join(found, first, ["shared", "rank"]).where("NOT struct(doc_id, version, place) <=> first")
    gone = later.select("doc_id", "version", F.explode(F.sequence(F.col("place"), F.expr("place + shared - 1"))).alias("place")).groupBy(
        F.col("doc_id").alias("of"), F.col("version").alias("v")).agg(F.array_sort(F.collect_set("place")).alias("removed"))
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("v")), "left").select(
        "doc_id", "removed", _without("text", "removed").alias("left")
    ).select("doc_id", F.col("left.n_lines").alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
             F.col("left.text").alias("text"))
