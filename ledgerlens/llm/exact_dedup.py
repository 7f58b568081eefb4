"""Exact duplicates of whole texts, without gathering a large group of copies anywhere.

Texts are equal when they are identical after lower-casing A-Z.  Copies are
combined in three steps, each of which compares the full content beside its
SHA-256 digest:

1. within each task, by the map side of an aggregate, so a task hands on one
   row per distinct text;
2. per (text, route), where a task's route is its partition number modulo
   ``ROUTES``, so the rows of one very common text meet in many tasks;
3. over the routes, at most ``ROUTES`` rows per text.

Documents then learn their group by a join on the digest.  Content travels
compressed; the compression is lossless and deterministic, so equal bytes
mean equal texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import split_join

ROUTES = 64


@F.arrow_udf(T.BinaryType())
def _digest(text: pa.Array) -> pa.Array:
    lower = pc.ascii_lower(text).cast(pa.binary())
    return pa.array([hashlib.sha256(t.as_py()).digest() for t in lower], pa.binary())


@F.arrow_udf(T.BinaryType())
def _content(text: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd", compression_level=1)
    lower = pc.ascii_lower(text).cast(pa.binary())
    return pa.array([codec.compress(t.as_py(), asbytes=True) for t in lower], pa.binary())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays.  A null text counts as
    empty.  A row without an id stays only when no row of its group has one.
    Rows that repeat both id and text cannot be told apart and get the same
    answer.  An empty table gives an empty result; other columns are ignored.
    Two different texts with one SHA-256 digest stop the job with an error.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = (
        rows.select("doc_id", _digest("text").alias("digest"), _content("text").alias("content"))
        .withColumn("route", F.spark_partition_id() % ROUTES)
        .groupBy("digest", "content", "route").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    # Routes meet by digest, which also serves the check that a digest stands for one content.
    texts = found.repartition("digest").groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("n")
    )
    one = F.when(F.count(F.lit(1)) == 1, F.max("n")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long")
    )
    groups = texts.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), one.alias("group_size"))
    return split_join(rows.select("doc_id", _digest("text").alias("digest")), groups, ["digest"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
