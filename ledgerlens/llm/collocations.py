"""Phrases whose words stand together far more often than their parts do alone.

A phrase's score is its count against the counts of its two parts, at the cut
where it looks worst.  Phrases grow word by word from pairs, and only where that
can still matter:

* The score cannot exceed ``bound(count, count of the first word)``, nor the same
  with the last word, and a longer phrase is never more frequent.  So once a
  phrase's bound to one side falls below the score that is looked for, no
  extension to that side can reach it.
* The score looked for, the *floor*, starts at the score of a language's best
  few thousand pairs.  All phrases that can reach it are counted, and those that
  nearly always stand inside a longer phrase are dropped.  If enough are left, the
  language is settled: everything else scores less.  If not, its floor falls and
  more phrases grow.

Counting goes over the texts once per phrase length.  Tasks add up what they find
before anything is shuffled, and leave out phrases that cannot matter by bit sets
of fixed size.  Phrases that pass a bit set by chance are counted in full, so every
count that is used is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bits import bit_set, holds
from ledgerlens.llm.components import saved, split_join

SCALE = 2_000_000   # the score of a phrase whose parts never stand alone is half of this
ROWS = 500           # texts that are joined before they are counted
STRETCH = 1 << 21    # bytes of text that are counted together
ROTATE = 21         # bits by which each further word's hash is turned

# Capitals become small, marks that end a piece become line ends, tabs become spaces.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


def phrase_hash(phrase: str) -> Column:
    """The hash of a phrase, from those of its words."""
    words = F.split(phrase, " ")
    whole = F.xxhash64(words[0])
    for i in (1, 2, 3):
        h, turn = F.xxhash64(F.get(words, F.lit(i))), ROTATE * i
        turned = F.shiftleft(h, turn).bitwiseOR(F.shiftrightunsigned(h, 64 - turn))
        whole = whole.bitwiseXOR(F.when(F.size(words) > i, turned).otherwise(0))
    return whole


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """``phrase_hash`` of the phrase of ``size`` words that begins at every word."""
    n = len(words) - size + 1
    whole = words[:n].copy()
    for i in range(1, size):
        turn = np.uint64(ROTATE * i)
        whole ^= words[i:i + n] << turn | words[i:i + n] >> np.uint64(64) - turn
    return whole


def _stretches(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``STRETCH`` bytes that end where a piece does."""
    at = 0
    while at < len(text):
        end = text.find(b"\n", at + STRETCH)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a prepared text, and the number of the piece that each is in."""
    x = np.frombuffer(text, np.uint8)
    black = np.concatenate([[False], (x != 32) & (x != 10), [False]])
    starts, ends = np.flatnonzero(black[1:] & ~black[:-1]), np.flatnonzero(black[:-1] & ~black[1:])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = x[black[1:-1]]
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.searchsorted(np.flatnonzero(x == 10), starts)


def _phrases(text: bytes, size: int, near: np.ndarray | None, right: np.ndarray | None, left: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``size`` words with their counts; for single words also the number of all, under null."""
    words, piece = _words(text)
    codes = words.indices.to_numpy().astype(np.int64)
    if size == 1:
        return pa.concat_arrays([words.dictionary, pa.nulls(1, pa.string())]), np.append(np.bincount(codes, minlength=len(words.dictionary)), len(codes))
    n = len(codes) - size + 1
    if n < 1:
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(w, 42) for w in words.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(words.dictionary))[codes]
    parts = holds(near, _hashes(h, min(size - 1, 2)))  # single words below pairs, pairs below anything longer
    wanted = piece[:n] == piece[size - 1:]
    for i in range(len(parts) - n + 1):
        wanted &= parts[i:i + n]
    if size > 2:
        inner = _hashes(h, size - 1)
        wanted &= holds(right, inner[:n]) | holds(left, inner[1:])
    at = np.flatnonzero(wanted)
    key = codes[at]
    for i in range(1, size):
        _, first, key, counts = np.unique(key * len(words.dictionary) + codes[at + i], return_index=True, return_inverse=True, return_counts=True)
    return pc.binary_join_element_wise(*(words.dictionary.take(pa.array(codes[at[first] + i])) for i in range(size)), " "), counts


def counted(texts: DataFrame, size: int, least: int, near: Broadcast | None = None, right: Broadcast | None = None,
            left: Broadcast | None = None) -> DataFrame:
    """``(lang, phrase, a)``: phrases of ``size`` words that occur ``least`` times or more.

    ``near`` holds the words (for pairs) or pairs of which a phrase may consist,
    ``right`` and ``left`` the phrases that may grow to that side.
    """
    sets = near, right, left

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [None if s is None else s.value for s in sets]
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            for lang in pc.unique(batch.column("lang")):
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").cast(pa.binary())
                for part in _stretches(b"\n".join(t.as_py() for t in texts).translate(LETTERS)):
                    phrases, counts = _phrases(part, size, *bits)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    return texts.mapInArrow(found, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("a")).where(f"a >= {least} OR phrase IS NULL")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l, r, score`` at their worst cut, and what extensions ``to_right`` and ``to_left`` can score at most.

    ``counts`` has the phrases' parts.  A phrase with a part that was not worth
    counting has no score.
    """
    cuts = phrases.withColumn("words", F.split("phrase", " ")).select(
        "lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")
    ).selectExpr("lang", "phrase", "a", "k", "size(words) - 1 AS cuts", "array_join(slice(words, 1, k), ' ') AS head",
                 "array_join(slice(words, k + 1, size(words)), ' ') AS tail")
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = split_join(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part], "left")
    times = f"CAST(a AS DECIMAL(20, 0)) * {SCALE}"  # beyond 64 bits for large counts
    return cuts.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({times} div (l + r) AS score, k, l, r)) FILTER (WHERE l + r IS NOT NULL)").alias("worst"),
        F.expr("count(l + r) = max(cuts)").alias("whole"),
        F.expr(f"min({times} div (l + a))").alias("to_right"), F.expr(f"min({times} div (a + r))").alias("to_left"),
    ).selectExpr("lang", "phrase", "a", "worst.l", "worst.r", "IF(whole, worst.score, NULL) AS score", "to_right", "to_left")


def _floors(pairs: DataFrame, wanted: int) -> dict[str, int]:
    """Per language the score of its pair number ``wanted``, 0 if it has fewer."""
    best = pairs.selectExpr("lang", "score", "row_number() OVER (PARTITION BY lang ORDER BY score DESC) AS place").where(f"place <= {wanted}")
    return {r.lang: r.floor for r in best.groupBy("lang").agg(F.expr(f"IF(count(*) < {wanted}, 0, min(score)) AS floor")).collect()}


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, share: int = 80, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` (at most 4) words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, at least ``least``, ``l`` and ``r`` those of its
    parts at the worst cut, ``n`` all words of the language.  A phrase goes when
    a longer one that holds it has ``share`` percent of its count or more.
    Phrases with equal scores are ranked by count, then by their bytes.  Rows
    without a language form language ``und``; null texts count as empty, and
    repeated rows count each time.  An empty table gives an empty result; other
    columns are ignored.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have 2 to 4 words")
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = saved(counted(texts, 1, least))
    totals, words = words.where("phrase IS NULL").selectExpr("lang", "a AS n"), words.where("phrase IS NOT NULL")
    found = saved(counted(texts, 2, least, near=bit_set(words, phrase_hash("phrase"))))
    pairs = saved(scored(found, words))
    near, wanted, done = bit_set(pairs, phrase_hash("phrase")), 2 * top, None
    floors = _floors(pairs, wanted)
    while floors:
        limits = F.broadcast(docs.sparkSession.createDataFrame(list(floors.items()), "lang string, floor long"))  # one row per language
        grown = known = pairs.join(limits, "lang")
        for size in range(3, longest + 1):
            right, left = (bit_set(grown.where(f"{side} >= floor"), phrase_hash("phrase")) for side in ("to_right", "to_left"))
            counts = words.unionByName(known.select("lang", "phrase", "a"))
            grown = saved(scored(counted(texts.join(limits, "lang", "left_semi"), size, least, near, right, left), counts)).join(limits, "lang")
            known = known.unionByName(grown)
        inner = known.selectExpr("lang", "a AS outer", "split(phrase, ' ') AS w").where("size(w) > 2").selectExpr(
            "lang", "outer", "explode(array(array_join(slice(w, 1, size(w) - 1), ' '), array_join(slice(w, 2, size(w)), ' '))) AS phrase")
        inner = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
        alone = known.where("score >= floor").join(inner, ["lang", "phrase"], "left").where(
            f"outer IS NULL OR CAST(outer AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {share}")
        ranked = saved(alone.withColumn("rank", F.expr(
            "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")).where(f"rank <= {top}"))
        enough = {r.lang for r in ranked.groupBy("lang").count().where(f"count = {top}").collect()}
        settled = [lang for lang, floor in floors.items() if floor == 0 or lang in enough]
        part = ranked.where(F.col("lang").isin(settled))
        done = part if done is None else done.unionByName(part)
        wanted *= 8
        floors = {k: v for k, v in _floors(pairs.where(~F.col("lang").isin(settled)), wanted).items()}
    if done is None:  # no pair is frequent enough
        done = pairs.withColumn("rank", F.lit(0))
    return done.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
