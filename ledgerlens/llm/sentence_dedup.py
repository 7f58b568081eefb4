"""Passages that repeat across or within documents, removed by sliding runs of sentences.

A text is split into sentences: at line ends and after closing punctuation.
Sentences of more than ``WINDOW`` words are cut further, before the word with the
least hash of every ``WINDOW`` neighbouring words.  The words around a cut
decide it, so a passage is cut alike wherever it starts, no piece is longer than
``WINDOW`` words, and any 50 words hold three whole pieces.  Characters of
scripts without spaces count as words here.

Runs of ``run`` consecutive sentences, or of more where these are too short to
tell a passage from chance, are hashed and the hashes are joined over all
documents.  The first place of a run, by document id and position, stays;
sentences covered by the same run anywhere else go.

Most runs occur once.  One short hash of every run is counted first; only runs whose
hash occurs again travel with their document and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.bits import bit_set, holds
from ledgerlens.llm.components import split_join, stored

RUN = 3          # sentences of one run, at least
MIN_WORDS = 10   # runs with fewer words repeat by chance,
MIN_BYTES = 60   # unless they have so many bytes, as in text without spaces
ROWS = 500       # texts whose runs are held together
SHORT = 24       # bits that the short hash of a run leaves out; the other 40 seldom agree by chance
WINDOW = 8       # neighbouring words of which one begins a new piece

# A number per byte, none for white space; a word's hash is the sum over its bytes.
BYTE_HASHES = np.array([0 if b == 32 or 9 <= b <= 13 else xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint64)
CLOSING = (0xE38082, 0xEFBC81, 0xEFBC9F)  # full-width . ! ?


def _dense(x: np.ndarray) -> np.ndarray:
    """Places of characters that are written without spaces: kana, Chinese characters, Thai and Lao consonants."""
    after = np.append(x[1:], 0), np.append(x[2:], (0, 0))[:len(x)]
    thai = (x == 0xE0) & ((after[0] == 0xB8) | (after[0] == 0xBA)) & (after[1] <= 0xAE)
    return np.flatnonzero((x >= 0xE3) & (x <= 0xE9) | thai)


def sentences(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and number of words of every sentence of a UTF-8 text; white space between them is in none."""
    x = np.frombuffer(text, np.uint8)
    black = np.concatenate([[False], (x != 32) & ((x < 9) | (x > 13)), [False]])
    starts, ends = np.flatnonzero(black[1:] & ~black[:-1]), np.flatnonzero(black[:-1] & ~black[1:])
    if not len(starts):
        return starts, ends, starts
    spaced = np.ones(len(starts), np.int64)
    if not text.isascii() and len(dense := _dense(x)):
        words, starts = starts, np.union1d(starts, dense)
        ends = np.minimum(ends[np.searchsorted(words, starts, "right") - 1], np.append(starts[1:], len(x)))
        spaced = np.isin(starts, words).astype(np.int64)
    lines = np.searchsorted(np.flatnonzero(x == 10), starts)
    closes = np.isin(x[ends - 1], (33, 46, 63))  # ! . ?
    if not text.isascii():
        wide = x.astype(np.int64)
        closes |= np.isin(wide[ends - 3] << 16 | wide[ends - 2] << 8 | wide[ends - 1], CLOSING) & (ends >= 3)
    closes[:-1] |= lines[1:] != lines[:-1]
    closes[-1] = True
    if len(starts) > WINDOW:
        of = np.cumsum(closes) - closes
        least = np.add.reduceat(BYTE_HASHES.take(x), starts) << 32 | np.arange(len(starts), dtype=np.uint64)
        for step in (1, 2, 4):  # the least of 2, 4 and then WINDOW words
            least = np.minimum(least[:-step], least[step:])
        # Windows lie within one sentence that is longer than they are.
        long = (np.bincount(of) > WINDOW)[of[WINDOW - 1:]] & (of[:len(least)] == of[WINDOW - 1:])
        least = (least[long] & 0xFFFFFFFF).astype(np.int64)
        closes[least[least > 0] - 1] = True
    last = np.flatnonzero(closes)
    first = np.concatenate([[0], last[:-1] + 1])
    return starts[first], ends[last], np.add.reduceat(spaced, first)


def runs_of(words: np.ndarray, sizes: np.ndarray, run: int) -> np.ndarray:
    """The shortest runs that count, one from every sentence on and one up to every sentence, as ``first << 32 | end``.

    Together they cover every sentence of any stretch that is long enough.
    """
    at = np.arange(len(words) + 1)
    sums = [(np.concatenate([[0], np.cumsum(x)]), least) for x, least in ((words, MIN_WORDS), (sizes, MIN_BYTES))]
    ends = np.maximum(np.minimum(*(np.searchsorted(s, s + least) for s, least in sums)), at + run)
    firsts = np.minimum(np.maximum(*(np.searchsorted(s, s - least, "right") - 1 for s, least in sums)), at - run)
    return np.unique(np.concatenate([(at << 32 | ends)[ends < len(at)], (firsts << 32 | at)[firsts >= 0]]))


def _runs(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts, and for every run of each: the text's row, the run's place, its two hashes, and whether the text had it before."""
    for part in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
        of, places, hashes, again = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
        for k, text in enumerate(part.column("text").cast(pa.binary())):
            text = text.as_py() or b""
            start, end, words = sentences(text)
            found = runs_of(words, end - start, run)
            one = b"".join([xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())]) if len(found) else b""
            own = [xxhash.xxh3_128_digest(one[16 * p:16 * q]) for p, q in zip((found >> 32).tolist(), (found & 0xFFFFFFFF).tolist())]
            seen = set()
            again += [h in seen or seen.add(h) is not None for h in own]
            hashes += own
            of.append(np.full(len(found), k))
            places.append(found)
        yield part, np.concatenate(of), np.concatenate(places), np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2), np.array(again, bool)


def _hashes(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """The short hash of every run, and nothing else."""
    for _, _, _, h, _ in _runs(batches, run):
        yield pa.RecordBatch.from_arrays([pa.array((h[:, 0].view(np.uint64) >> np.uint64(SHORT)).view(np.int64))], ["a"])


def _repeated(batches: Iterator[pa.RecordBatch], run: int, bits: Broadcast) -> Iterator[pa.RecordBatch]:
    """Runs that may occur elsewhere too, with document, place and whether the document had the same run before."""
    for part, of, places, h, again in _runs(batches, run):
        some = np.flatnonzero(holds(bits.value, h[:, 0].view(np.uint64)))
        rows = pa.array(of[some])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(rows), part.column("version").take(rows), pa.array(h[some, 0]), pa.array(h[some, 1]),
             pa.array(places[some]), pa.array(again[some])],
            ["doc_id", "version", "a", "b", "place", "again"],
        )


@F.arrow_udf(T.StructType().add("text", "string").add("n_sentences", "long").add("removed", "long"))
def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.cast(pa.binary()).to_pylist(), places):
        start, end, _ = sentences(text or b"")
        drop = np.zeros(len(start), bool)
        if gone.is_valid:
            found = gone.values.to_numpy()
            edges = np.bincount(found >> 32, minlength=len(start) + 1) - np.bincount(found & 0xFFFFFFFF, minlength=len(start) + 1)
            drop = np.cumsum(edges)[:-1] > 0
            # A sentence goes with the white space that follows it.
            edge = np.append(start, len(text))
            edge[0] = 0
            text = b"".join(text[a:b] for a, b, d in zip(edge.tolist(), edge[1:].tolist(), drop) if not d)
        out.append({"text": None if text is None else text.decode(), "n_sentences": len(start), "removed": int(drop.sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_sentences", pa.int64()), ("removed", pa.int64())]))


def without_repeats(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_sentences, n_removed, text`` (what is left).

    Null texts stay null, empty ones empty; texts of fewer than ``run``
    sentences are left alone.  Rows that share an id count as one document
    when the first place of a run is chosen.  An empty table gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    often = rows.mapInArrow(lambda b: _hashes(b, run), "a long").groupBy("a").count().where("count > 1")
    bits = bit_set(often, F.shiftleft("a", SHORT))
    runs = stored(rows.mapInArrow(
        lambda b: _repeated(b, run, bits), f"doc_id {kind}, version long, a long, b long, place long, again boolean"))
    repeated = runs.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = split_join(runs, repeated.select("a", "b", "first"), ["a", "b"]).where("again OR NOT doc_id <=> first")
    gone = later.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("v")).agg(F.collect_set("place").alias("places"))
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("v")), "left").select(
        "doc_id", _without("text", "places").alias("left")
    ).select("doc_id", F.col("left.n_sentences").alias("n_sentences"), F.col("left.removed").alias("n_removed"),
             F.col("left.text").alias("text"))
