"""Near-duplicate vectors: all pairs at or above a cosine, compared block by block.

Vectors are scaled to length one, where cosine and distance say the same.
Equal vectors are collapsed into one node with a count.  The nodes are dealt
to cells around pivots, and cells are cut into blocks of bounded size, whose
rows are kept in tiles around centres of their own.

Two cells, or two tiles, that are farther apart than the linking distance plus
both radii hold no link and are never compared.  All others are, by
single-precision matrix products; pairs too close to the limit for these are
checked in double precision.  Without structure in the vectors every pair is
compared, so the number of products grows with the square of the table.  Blocks
grow with it up to a fixed size, which keeps copies of them few.  A task returns
counts and a spanning forest of its links, never the links themselves.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import BATCH_SETTING, Forest, connected_components, saved

BLOCK = 4096             # vectors of one block; more in large tables,
BLOCK_BYTES = 1 << 23    # up to this size
LEAST_BLOCKS = 16        # and as long as there are this many blocks to spread over tasks
MAX_PIVOTS = 1024
SLACK = 1e-5             # rounding allowed for while pruning
PRODUCTS = 1 << 21       # cosines held at once


def _unit(size: int):
    @F.arrow_udf("binary")
    def unit(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors.to_pylist():
            x = np.zeros(size)
            if v and None not in v:
                x[:len(v)] = v
                x /= np.abs(x).max() or 1.0
                x /= np.linalg.norm(x) or 1.0
            out.append((x + 0.0).tobytes() if np.isfinite(x).all() and x.any() else None)
        return pa.array(out, pa.binary())

    return unit


def _nearest(pivots: np.ndarray):
    @F.arrow_udf("struct<cell:int,distance:double>")
    def nearest(units: pa.Array) -> pa.Array:
        cells, far = [], []
        for at in range(0, len(units), BLOCK):
            x = _matrix(units[at:at + BLOCK].to_pylist())
            cosine = x @ pivots.T
            best = cosine.argmax(1)
            cells.append(best)
            far.append(_distance(cosine[np.arange(len(x)), best]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(cells).astype(np.int32)), pa.array(np.concatenate(far))], ["cell", "distance"]
        )

    return nearest


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One block as one row: ids, counts and vectors, ordered by tile, and the centres and radii of the tiles."""
    x = _matrix(rows["unit"].tolist())
    centres = x[np.linspace(0, len(x) - 1, math.isqrt(len(x)), dtype=np.int64)]
    tile = np.concatenate([(x[at:at + BLOCK] @ centres.T).argmax(1) for at in range(0, len(x), BLOCK)])
    order = np.argsort(tile, kind="stable")
    some, starts = np.unique(tile[order], return_index=True)
    x = x[order]
    far = _distance(np.einsum("ij,ij->i", x, centres[tile[order]]))
    np.savez(
        out := io.BytesIO(), ids=rows["node"].to_numpy()[order], counts=rows["copies"].to_numpy()[order], x=x,
        bounds=np.append(starts, len(x)), centres=centres[some], radius=np.maximum.reduceat(far, starts),
    )
    return pd.DataFrame({"block": rows["block"].iloc[:1], "vectors": [out.getvalue()]})


class _Block:
    def __init__(self, packed: bytes):
        with np.load(io.BytesIO(packed)) as f:
            self.ids, self.counts, self.x = f["ids"], f["counts"], f["x"]
            self.bounds, self.centres, self.radius = f["bounds"], f["centres"], f["radius"]
        self.single = self.x.astype(np.float32)


def _linked(a: _Block, b: _Block, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows at or above ``cosine``, in pieces; of one block with itself, each pair at least once."""
    size = a.x.shape[1]
    slack = (size + 8) * 2.0**-23  # bounds the error of a single-precision cosine
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    near = _distance(a.centres @ b.centres.T) <= reach + a.radius[:, None] + b.radius[None, :]
    if a is b:
        near = np.triu(near)
    for tile, others in enumerate(near):
        cols = None if others.all() else np.flatnonzero(np.repeat(others, np.diff(b.bounds)))
        right = b.single if cols is None else b.single[cols]
        if not len(right):
            continue
        step = max(1, PRODUCTS // len(right))
        for at in range(a.bounds[tile], a.bounds[tile + 1], step):
            dots = (a.single[at:min(at + step, a.bounds[tile + 1])] @ right.T).ravel()
            found = np.flatnonzero(dots >= np.float32(cosine - slack))
            i, j = at + found // len(right), found % len(right)
            j = j if cols is None else cols[j]
            keep = dots[found] > cosine + slack
            close = np.flatnonzero(~keep)
            for some in np.array_split(close, 1 + len(close) * size // PRODUCTS):
                keep[some] = np.einsum("ij,ij->i", a.x[i[some]], b.x[j[some]]) >= cosine
            if keep.any():
                yield i[keep], j[keep]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks: every linked node, its number of links there, and the root that its links lead to."""
    for batch in batches:
        for left, right in zip(batch.column(0), batch.column(1)):
            a = _Block(left.as_py())
            b = _Block(right.as_py()) if right.is_valid else a
            n = len(a.ids)
            ids = a.ids if a is b else np.concatenate([a.ids, b.ids])
            links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for i, j in _linked(a, b, cosine):
                if a is b:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + n
                np.add.at(links, i, b.counts[j if a is b else j - n])
                np.add.at(links, j, a.counts[i])
                forest.link(i, j)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some]), pa.array(ids[forest.root(some)])], ["node", "links", "root"]
            )


def _pivots(nodes: DataFrame, count: int) -> np.ndarray:
    """``count`` vectors in the order of their hashes."""
    return _matrix([bytes(r[0]) for r in nodes.select("unit").orderBy(F.xxhash64("unit")).limit(count).collect()])


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors at or above ``cosine``,
    ``component_id`` is the least id reachable over links and ``kept`` marks
    the vector that carries it.  Vectors that are null, empty, zero or hold a
    null or non-finite value link with nothing.  Shorter vectors count as if
    followed by zeros.  Equal vectors link with each other; null ids are
    passed over when a component is named.  An empty table gives an empty
    result; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"))
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    unit = saved(rows.select("vec_id", _unit(max(size, 1))("v").alias("unit")))
    nodes = saved(
        unit.where("unit IS NOT NULL").groupBy("unit")
        .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    alone = unit.where("unit IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    total = nodes.count()
    if not total:
        return alone
    found = _found(nodes, total, size, cosine)
    named = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    full = (
        nodes.join(links, "node", "left").join(named, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = full.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = full.join(least, "component").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return unit.join(answer, "unit").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    ).unionByName(alone)


def _block_rows(total: int, size: int) -> int:
    """Vectors of one block.  Each block travels to all others, so a large table needs large ones."""
    return max(BLOCK, min(total // LEAST_BLOCKS, BLOCK_BYTES // (8 * size)))


def _found(nodes: DataFrame, total: int, size: int, cosine: float) -> DataFrame:
    """The rows of ``_compare`` for all pairs of blocks that may hold links, stored."""
    spark = nodes.sparkSession
    block = _block_rows(total, size)
    pivots = _pivots(nodes, min(MAX_PIVOTS, math.ceil(total / block)))
    placed = saved(nodes.select("node", "copies", "unit", _nearest(pivots)("unit").alias("at")).select(
        "node", "copies", "unit", "at.*"))
    # One row per pivot: how far its cell reaches and how many blocks it fills.
    cells = placed.groupBy("cell").agg(F.max("distance").alias("far"), F.count(F.lit(1)).alias("n")).toPandas()
    cells["blocks"] = -(-cells["n"] // block)
    far = cells["far"].to_numpy()
    apart = _distance(pivots[cells["cell"]] @ pivots[cells["cell"]].T)
    near = np.argwhere(np.triu(apart <= math.sqrt(2 - 2 * cosine) + far[:, None] + far[None, :] + SLACK))
    cell, blocks = cells["cell"].to_numpy(), cells["blocks"].to_numpy()
    partners = spark.createDataFrame(
        pd.DataFrame({"c": cell[near[:, 0]], "nc": blocks[near[:, 0]], "d": cell[near[:, 1]], "nd": blocks[near[:, 1]]}),
        "c long, nc long, d long, nd long",
    )
    pairs = (
        partners.selectExpr("c", "d", "nd", "explode(sequence(0L, nc - 1)) AS k")
        .selectExpr("c", "d", "k", "explode(sequence(0L, nd - 1)) AS m").where("c <> d OR k <= m")
        .selectExpr("c * 4294967296 + k AS p", "d * 4294967296 + m AS q")
        # Either block may carry the pair; taking turns spreads the pairs of a large cell over its blocks.
        .selectExpr("CASE WHEN (p + q) % 2 = 0 THEN p ELSE q END AS i", "CASE WHEN (p + q) % 2 = 0 THEN q ELSE p END AS j")
    )
    per_cell = F.broadcast(spark.createDataFrame(cells[["cell", "blocks"]].astype("int64"), "cell long, blocks long"))
    packed = saved(
        placed.join(per_cell, "cell")
        .withColumn("block", F.expr("CAST(cell AS LONG) * 4294967296 + pmod(xxhash64(unit), blocks)"))
        .select("block", "node", "copies", "unit").groupBy("block").applyInPandas(_pack, "block long, vectors binary")
    )
    left = packed.select(F.col("block").alias("i"), F.col("vectors").alias("left"))
    right = packed.select(F.col("block").alias("j"), F.col("vectors").alias("right"))
    found = pairs.join(left, "i").join(right, "j").select(
        "left", F.when(F.col("i") != F.col("j"), F.col("right")).alias("right")
    ).mapInArrow(lambda batches: _compare(batches, cosine), "node long, links long, root long")
    rows = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, 1)  # a pair of blocks is large: Python takes them one by one
    try:
        return saved(found)
    finally:
        spark.conf.set(BATCH_SETTING, rows)
