"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

A fingerprint has bit i set when more than half of the document's word
shingles have bit i set in their XXH64 hash.  To find fingerprints that
differ in at most ``max_bits`` bits, the 64 bits are cut into
``max_bits // 2 + 1`` segments, so few that at least one segment of a linked
pair differs by one bit or none.  Each segment is indexed once per bit with
that bit left out; two segments within one bit of each other share such a
variant.  Fingerprints that share a variant are compared in full.

Equal fingerprints are collapsed first.  A variant shared by very many
fingerprints is split into blocks, every pair of blocks is its own group, and
a group hands on a spanning forest of its links instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import Forest, connected_components, saved, split_join

BLOCK = 4096      # fingerprints of one variant that are compared together
PART = 1 << 15    # fingerprints whose variants are made by one task
FEW = 8           # groups up to this size are compared side by side with others
SEED = 42


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    n = len(words) - last
    rows = -(-n // 128) * 128
    hashes = np.zeros(rows, np.uint64)
    hashes[:n] = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[last:].tolist())), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, rows, 1 << 17):
        bits = np.unpackbits(hashes[at:at + (1 << 17)].astype("<u8").view(np.uint8), bitorder="little")
        counts += np.add.reduce(bits.reshape(-1, 128, 64), axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
    value = int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every text; a null text counts as empty."""

    @F.arrow_udf("long")
    def of_text(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", words_per_shingle) for t in text.cast(pa.binary())], pa.int64())

    return docs.select(F.col(id_col).alias("doc_id"), of_text(F.col(text_col)).alias("bits"))


def _variants(bits: Column, segments: int) -> Column:
    """All segment variants with one bit left out, each as one long: left-out bit above, rest of the segment below."""
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    out = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))
        for bit in range(high - low):
            rest = segment.bitwiseAND(F.lit(~(1 << bit)).cast("long"))
            out.append(rest.bitwiseOR(F.lit((low + bit) << 32).cast("long")))
    return F.array(*out)


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (key, a, b); runs arrive together and may span batches."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        cols = [batch.column(i).to_numpy() for i in range(5)]
        if rest is not None:
            cols = [np.concatenate(x) for x in zip(rest, cols)]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in cols[:3]], axis=0)) + 1
        cut = int(new[-1]) if len(new) else 0
        rest = [c[cut:] for c in cols]
        if cut:
            yield from _compared(cols[3][:cut], cols[4][:cut], np.concatenate([[0], new]), max_bits)
    if rest is not None and len(rest[0]):
        yield from _compared(rest[3], rest[4], np.array([0, len(rest[0])]), max_bits)


def _compared(bits: np.ndarray, block: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(starts)
    run = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    few = np.flatnonzero((sizes[run] > 1) & (sizes[run] <= FEW))
    for off in range(1, FEW):
        i, j = few[:-off], few[off:]
        near = (run[i] == run[j]) & (np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= max_bits)
        found.append((bits[i[near]], bits[j[near]]))
    for r in np.flatnonzero(sizes > FEW):
        own, side = bits[starts[r]:starts[r + 1]], block[starts[r]:starts[r + 1]]
        forest, split = Forest(len(own)), side[0] != side[-1] or len(np.unique(side)) > 1
        for at in range(0, len(own), 512):
            near = np.bitwise_count((own[at:at + 512, None] ^ own[None, :]).view(np.uint64)) <= max_bits
            if split:  # links inside one block are found where that block meets itself
                near &= side[at:at + 512, None] != side[None, :]
            i, j = np.nonzero(near)
            forest.link(i + at, j)
        roots = forest.root(np.arange(len(own)))
        found.append((own, own[roots]))
    src, dst = (np.concatenate(x) for x in zip(*found))
    apart = src != dst
    if apart.any():
        pairs = np.unique(np.stack([src[apart], dst[apart]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])


def near_links(bits: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``(src, dst)`` that connect all distinct values of ``bits`` linked at ``max_bits`` or fewer bits."""
    segments = max(2, max_bits // 2 + 1)
    bits = bits.repartition(bits.count() // PART + 1, "bits")
    keyed = bits.select(F.explode(_variants(F.col("bits"), segments)).alias("key"), "bits")
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    met = split_join(keyed, large, ["key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "key", "bits", own.alias("own"), F.expr("explode(sequence(0, blocks - 1))").alias("other")
    )
    groups = met.select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "bits", "own")
    return groups.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b").mapInArrow(
        lambda batches: _links(batches, max_bits), "src long, dst long"
    )


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least id reachable over links of at most
    ``max_bits`` differing bits, the document's own included; ids that are
    null are passed over, and a component without any id has a null one.
    Null and empty texts have fingerprint zero and are linked like any other.
    An empty table gives an empty result; other columns are ignored.
    """
    marked = saved(fingerprints(docs, words_per_shingle, id_col, text_col))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    named = connected_components(near_links(nodes.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    grouped = nodes.join(named, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(least, "component").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
