"""Byte-level BPE: whole texts to token ids and back.

Texts up to ``chunk_chars`` are encoded where they are read.  A longer text
is cut into chunks that go to different tasks, each with the text around its
ends.  At a cut the split pattern is run from before the cut and from the cut
itself; from the first boundary that both runs share, and that lies between a
visible character and white space, the two agree for good.  Pieces run from
one such point to the next, so their ids can simply be joined.  Where the text
around a cut has no such point (one endless word, say), the neighbouring
chunks are joined again and encoded as one piece.

Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import array
import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
ROWS = 500    # texts whose ids are held together
AROUND = 512  # characters on either side of a cut in which the runs must meet


def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_tokens(ranks), special_tokens={})


def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


def _lists(ids: Iterator[list[int]]) -> pa.Array:
    """One Arrow list per item; each is packed before the next is made, as Python numbers take nine times the room."""
    values, offsets = array.array("i"), [0]
    for x in ids:
        values.extend(x)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(values, np.int32), pa.int32()))


def meeting_point(before: str, after: str, pattern: str = SPLIT_PATTERN) -> int | None:
    """First offset in ``after`` where a run from the start of ``before`` and a run from ``after`` both split."""
    text, at = before + after, len(before)
    split = regex.compile(pattern)
    both = {m.end() for m in split.finditer(text)} & {at + m.end() for m in split.finditer(after)}
    return min((p - at for p in both if p < len(text) and text[p] in " \t\r\n" and not text[p - 1].isspace()), default=None)


def _cut(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    around = min(AROUND, size)
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"]):
            for k, at in enumerate(range(0, len(text), size)):
                end = at + size
                yield pd.DataFrame({
                    "row": [row], "k": [k], "body": [text[at:end]],
                    "head": [text[at - around:at] if k else None], "tail": [text[end:end + around] or None],
                })


def _pieces(batches: Iterator[pd.DataFrame], ranks: bytes, pattern: str) -> Iterator[pd.DataFrame]:
    """Ids of each chunk's piece, or its text where one of its ends has no meeting point."""
    encoding = _encoding(ranks, pattern)
    for batch in batches:
        out = []
        for r in batch.itertuples():
            start = meeting_point(r.head, (r.body + (r.tail or ""))[:len(r.head)], pattern) if r.head else 0
            end = meeting_point(r.body[-AROUND:], r.tail, pattern) if r.tail else 0
            text = (r.body + (r.tail or "")[:end or 0])[start or 0:]
            whole = start is not None and end is not None
            out.append((r.row, r.k, encoding.encode_ordinary(text) if whole else None, None if whole else text))
        yield pd.DataFrame(out, columns=["row", "k", "ids", "text"])


def _joined(pieces: pd.DataFrame, ranks: bytes, pattern: str) -> pd.DataFrame:
    ids, text, encoding = [], "", None
    for piece in [*pieces.sort_values("k").itertuples(), None]:
        if piece is not None and piece.ids is None:
            text += piece.text
            continue
        if text:
            encoding = encoding or _encoding(ranks, pattern)
            ids.append(encoding.encode_ordinary(text))
            text = ""
        if piece is not None:
            ids.append(piece.ids)
    return pd.DataFrame({"row": pieces["row"].iloc[:1], "ids": [np.concatenate(ids).astype(np.int32)]})


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``; ``ranks`` is the content of a tiktoken rank file.

    The ids are those of the tiktoken library without special tokens.  Null
    and empty texts have no ids; repeated rows and null ids stay as they are,
    an empty table gives an empty result, and other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, pattern)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = _lists(encoding.encode_ordinary(t.as_py()) for t in part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.length("text") <= chunk_chars).mapInArrow(encoded, f"doc_id {kind}, ids array<int>")
    # The row's own id travels as text beside a number that tells repeated ids apart.
    long = rows.where(F.length("text") > chunk_chars).select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("n")).alias("key"), "text"
    ).select(F.to_json("key").alias("row"), "text")
    chunks = long.mapInPandas(lambda b: _cut(b, chunk_chars), "row string, k long, body string, head string, tail string")
    pieces = chunks.repartition("row", "k").mapInPandas(
        lambda b: _pieces(b, ranks, pattern), "row string, k long, ids array<int>, text string"
    )
    whole = pieces.groupBy("row").applyInPandas(lambda p: _joined(p, ranks, pattern), "row string, ids array<int>")
    return short.unionByName(whole.select(F.from_json("row", f"doc_id {kind}")["doc_id"].alias("doc_id"), "ids"))


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of id arrays stands for; null for null, an error for an unknown id."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = {rank: token for token, rank in _tokens(ranks).items()}
        for batch in batches:
            yield pa.array([None if x is None else b"".join(map(known.__getitem__, x)) for x in _rows(batch)], pa.binary())

    return decoded(ids)


def id_digest(ids: Column) -> Column:
    """SHA-256, in lower-case hex, of id arrays written as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array([
            hashlib.sha256(x.values.to_numpy().astype("<u4")).hexdigest() if x.is_valid else None for x in batch
        ], pa.string())

    return digest(ids)


def _rows(batch: pa.Array) -> Iterator[list[int] | None]:
    """The arrays one by one, so that only one is held as Python numbers."""
    return (x.values.to_numpy().tolist() if x.is_valid else None for x in batch)
