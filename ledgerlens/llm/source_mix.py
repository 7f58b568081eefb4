"""Mixing sources to target weights: how many words of each document a training mix takes.

Every source gets a target: its weight's share of all words, but never more
than ``max_repeats`` times what it has; what is cut off goes to the others by
weight.  Blocks of equally many words are allocated to sources by highest
quotients (Sainte-Lague), and within a source to its shards, so every shard has
an integer quota before a single document is chosen.  A shard lays its documents
end to end in a seeded order, cuts them into blocks and takes its quota: all
blocks as often as that goes, then a seeded choice of them.  A document takes part
with the words that lie in chosen blocks.

A block has ``BLOCK_WORDS`` words however large the corpus is, and fewer where a
small source would otherwise get under ``LEAST_BLOCKS``.
Shards hold about ``SHARD_ROWS`` documents however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import saved

SHARD_ROWS = 2000
BLOCK_WORDS = 64
LEAST_BLOCKS = 1000
AT_ONCE = 1 << 20  # blocks of one document that are looked at together


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Runs of characters other than ASCII white space; 0 for null."""
    return pa.array([len(t.split()) if t else 0 for t in text.cast(pa.binary()).to_pylist()], pa.int64())


def highest_quotients(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: ``seats`` go one by one to the highest ``votes / (2 * seats so far + 1)``; ties to the first."""
    votes = np.asarray(votes, float)
    if seats <= 0 or not votes.sum():
        return np.zeros(len(votes), np.int64)
    low, high = 0.0, 2 * votes.sum() / seats + votes.max() * 2 + 1
    for _ in range(100):  # the least divisor that gives away no more than there is
        middle = (low + high) / 2
        if np.floor(votes / middle + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    won = np.floor(votes / high + 0.5).astype(np.int64)
    while (left := seats - int(won.sum())) > 0:
        best = np.argsort(-votes / (2 * won + 1), kind="stable")[:left]
        best = best[votes[best] > 0]
        won[best] += 1
    return won


def targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: int) -> np.ndarray:
    """Shares of ``sizes.sum()`` by weight, none above ``max_repeats`` times its size."""
    cap, total = max_repeats * sizes.astype(float), float(sizes.sum())
    out, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = weights * (total - out[~open_].sum()) / weights[open_].sum()
        over = open_ & (share > cap)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over], open_ = cap[over], open_ & ~over
    return out


def block_size(wanted: np.ndarray) -> int:
    """Words of a block: small enough for the least target above 0."""
    some = wanted[wanted > 0]
    return int(np.clip(some.min() // LEAST_BLOCKS, 1, BLOCK_WORDS)) if len(some) else 1


def seeded_order(blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, stride)`` for each number of blocks: block ``k`` has place ``(start + k * stride) % blocks``, each place once."""
    rng, n = np.random.default_rng(seed), np.maximum(blocks, 1)
    start, stride = rng.integers(0, n), rng.integers(1, n + 1)
    while (shared := np.gcd(stride, n) > 1).any():
        stride[shared] = stride[shared] % n[shared] + 1
    return start, stride


@F.arrow_udf(T.LongType())
def words_chosen(begin: pa.Array, end: pa.Array, block: pa.Array, blocks: pa.Array, rest: pa.Array, start: pa.Array,
                 stride: pa.Array) -> pa.Array:
    """How many of a shard's words ``begin`` to ``end`` lie in the blocks whose place is below ``rest``."""
    out = np.zeros(len(begin), np.int64)
    columns = [c.to_numpy(zero_copy_only=False) for c in (begin, end, block, blocks, rest, start, stride)]
    for i, (b, e, size, n, left, first, step) in enumerate(zip(*(c.tolist() for c in columns))):
        if left and e > b:
            for k in range(b // size, (e - 1) // size + 1, AT_ONCE):
                at = np.arange(k, min(k + AT_ONCE, (e - 1) // size + 1))
                at = at[(first + at * step) % n < left] * size
                out[i] += (np.minimum(at + size, e) - np.maximum(at, b)).sum()
    return pa.array(out)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, source_size, target, taken``.

    ``size`` is the text's number of words (null: 0), ``taken`` how many words
    the mix takes of it, repeats counted, at most ``max_repeats`` times its
    size.  ``weights`` go to the sources in code-point order, null last, and
    start again when they run out.  The same input and seed give the same mix;
    rows that repeat an id stand side by side in the seeded order.  Without
    any words nothing is taken; an empty table gives an empty result; other
    columns are ignored.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(text_col).alias("size")))

    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        s = sources.sort_values("source", na_position="last").reset_index(drop=True)
        weight = np.resize(np.array(weights, float), len(s))
        s["target"] = targets(s["source_size"].to_numpy(), weight, max_repeats)
        s["block"] = block_size(s["target"].to_numpy())
        s["share"] = highest_quotients(s["target"].to_numpy(), round(s["target"].sum() / s["block"].iloc[0]))
        return s

    # One row per source from here to the shards.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).groupBy(
        ).applyInPandas(plan, "source string, source_size long, n long, target double, block long, share long")
    planned = sources.select(F.col("source").alias("of"), "source_size", "target", "block", "share",
                             F.ceil(F.col("n") / SHARD_ROWS).alias("shards"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.join(planned, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "block", "share", order.alias("order"),
        F.pmod(F.xxhash64("order"), "shards").alias("shard"),
    )

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        s = shards.sort_values("shard").reset_index(drop=True)
        s["blocks"] = -(-s["words"] // s["block"])
        s["quota"] = highest_quotients(s["words"].to_numpy(), int(s["share"].iloc[0]))
        s["quota"] = np.minimum(s["quota"], max_repeats * s["blocks"])
        s["start"], s["stride"] = seeded_order(s["blocks"].to_numpy(), seed)
        return s[["source", "shard", "blocks", "quota", "start", "stride"]]

    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("words"), F.max("share").alias("share"), F.max("block").alias("block"),
    ).groupBy("source").applyInPandas(quotas, "source string, shard long, blocks long, quota long, start long, stride long").select(
        F.col("source").alias("of"), F.col("shard").alias("part"), "blocks", "quota", "start", "stride")
    laid = placed.withColumn("end", F.expr(
        "sum(size) OVER (PARTITION BY source, shard ORDER BY order, doc_id, size ROWS UNBOUNDED PRECEDING)"
    )).join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))).selectExpr(
        "*", "end - size AS begin", "quota DIV greatest(blocks, 1) AS rounds", "quota % greatest(blocks, 1) AS rest")
    chosen = words_chosen("begin", "end", "block", "blocks", "rest", "start", "stride")
    return laid.select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + chosen).alias("taken"))
