"""Connected components of an edge table, by alternating large-star and small-star steps.

Every round rewires each node to the least neighbour it knows, first towards
larger and then towards smaller neighbours, until only stars are left (about
log n rounds).  Edges stay in Spark: each round is two aggregates and two
joins, and is checkpointed to the shared folder so a lost executor costs one
round at most.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root, state_path


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH = 2000     # texts that travel to Python together; Spark's own 10,000 can be very large


def light_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``BATCH``; a smaller setting stays.

    A batch of texts is held by the executor and by its Python worker at once,
    and neither returns all of that memory between jobs.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH:
        spark.conf.set(BATCH_SETTING, BATCH)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``saved`` as a compressed table: for many rows whose columns repeat, or are not all read again."""
    spark, path = df.sparkSession, state_path(df.sparkSession, f"rows-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join on ``keys`` that stays spread out when one key holds a large share of ``left``.

    Spark splits an overfull partition of a join only if both inputs were
    shuffled for that join alone.  An aggregate on the same keys would lend it
    its own shuffle; one more key, made of the others, prevents that.  One bit
    is enough, and takes next to no room in the compressed shuffle.
    """
    own = F.xxhash64(*keys) > 0
    return left.withColumn("_own", own).join(right.withColumn("_own", own), ["_own", *keys], how).drop("_own")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; a component is named by its least node.

    Loops, repeated edges and edges with a null end are ignored; nodes without edges do not appear.
    """
    high, low = F.greatest("src", "dst"), F.least("src", "dst")
    now = saved(
        edges.where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst")
        .select(high.alias("u"), low.alias("v")).distinct()
    )
    state = _signature(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = split_join(both, least, ["u"]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        small = split_join(large, least.withColumnRenamed("v", "m"), ["u"]).where("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        )
        now = saved(small.unionByName(least).distinct())
        before, state = state, _signature(now)
        if state == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


class Forest:
    """Union-find over ``n`` positions for links found inside one task, whole arrays at a time."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: np.ndarray) -> np.ndarray:
        r = self.parent[i]
        while True:
            up = self.parent[r]
            if np.array_equal(up, r):
                return r
            r = up

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root(i), self.root(j)
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
